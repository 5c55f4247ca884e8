"""Merge batches of pending sign-ups and role changes into the accounts table.

Each merge publishes a full snapshot as ``app_users``. It reads the latest snapshot in
``output_dir``, falling back to the source table, so merges can run sequentially on one directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.draws import deterministic_uuid
from riskloom.operators.first_come import resolve_claims, drop_conflicting_claims
from riskloom.operators.layout import join_lookup
from riskloom.schemas import TABLE_SCHEMAS
from riskloom.session import checkpoint_df
from riskloom.sources.runs import Run, find_latest_run, read_latest
from riskloom.sources.tables import read_table

__all__ = ["validate_sign_ups", "register_accounts", "apply_role_changes"]

UNIQUE_FIELDS = ("username", "email")
CALL_ORDER = ("called_at", "call_id")
DEFAULT_ROLE = "user"

# Maximum lengths of account fields, in characters.
MAX_USERNAME, MAX_EMAIL, MAX_ROLE = 100, 255, 20

# Matches any character except whitespace as browsers define it, which includes Unicode separators.
_VISIBLE_CHAR_PATTERN = r"[^\t-\r\p{Z}\x{FEFF}]"


def _read_current_accounts(
    spark: SparkSession, tables_dir: str, output_dir: str | None
) -> DataFrame:
    if output_dir and find_latest_run(spark, output_dir):
        return read_latest(spark, output_dir, "app_users", TABLE_SCHEMAS["app_users"])
    return read_table(spark, tables_dir, "app_users")


def _read_distinct_calls(
    spark: SparkSession, tables_dir: str, call_kind: str, *fields: str
) -> DataFrame:
    calls_df = read_table(spark, tables_dir, "account_calls").filter(
        col("call_kind") == call_kind
    )
    return calls_df.select(*CALL_ORDER, *fields).distinct()


def validate_sign_ups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the registration form's validation rules and return one error per invalid field."""

    def is_blank(name: str) -> Column:
        return ~coalesce(name, lit("")).rlike(_VISIBLE_CHAR_PATTERN)

    is_valid_email = col("email").rlike(
        rf"{_VISIBLE_CHAR_PATTERN}@{_VISIBLE_CHAR_PATTERN}+\.{_VISIBLE_CHAR_PATTERN}"
    )
    errors_df = _read_distinct_calls(
        spark, tables_dir, "register", *UNIQUE_FIELDS
    ).withColumns(
        {
            "username": when(is_blank("username"), "Username is required"),
            "email": when(is_blank("email"), "Email is required").when(
                ~is_valid_email, "Email is invalid"
            ),
        }
    )
    return errors_df.unpivot(
        "call_id", list(UNIQUE_FIELDS), "field_name", "message"
    ).dropna()


def register_accounts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process sign-ups as if serially in arrival order, enforcing unique usernames and emails.

    Returns each call's status: 'missing_field', 'exists', 'too_long' or 'accepted', the first that
    applies. Accepted calls are inserted as accounts. Inserts are idempotent: on a rerun these calls
    match existing accounts and add nothing.
    """
    accounts_df = _read_current_accounts(spark, tables_dir, output_dir)
    calls_df = checkpoint_df(
        _read_distinct_calls(spark, tables_dir, "register", *UNIQUE_FIELDS)
    )
    is_complete = expr("coalesce(username != '' AND email != '', false)")
    is_too_long = (length("username") > MAX_USERNAME) | (length("email") > MAX_EMAIL)
    candidates_df = checkpoint_df(
        drop_conflicting_claims(
            calls_df.filter(is_complete), accounts_df, UNIQUE_FIELDS
        )
    )
    accepted_df = resolve_claims(
        candidates_df.filter(~is_too_long), UNIQUE_FIELDS, CALL_ORDER
    )

    candidate_statuses_df = accepted_df.select(
        "call_id", lit("accepted").alias("status")
    ).union(
        _filter_calls_before_accepted(
            candidates_df.filter(is_too_long), accepted_df
        ).select("call_id", lit("too_long"))
    )
    rejection_status = when(is_complete, "exists").otherwise("missing_field")
    statuses_df = calls_df.join(candidate_statuses_df, "call_id", "left").select(
        "call_id", *UNIQUE_FIELDS, coalesce("status", rejection_status).alias("status")
    )
    new_accounts_df = accepted_df.select(
        deterministic_uuid("account", *UNIQUE_FIELDS, "call_id").alias("user_id"),
        *UNIQUE_FIELDS,
        lit(DEFAULT_ROLE).alias("user_role"),
        col("called_at").alias("created_at"),
    )
    with Run(spark, output_dir) as run:
        tables = {
            "app_users": accounts_df.unionByName(new_accounts_df),
            "sign_ups": statuses_df,
        }
        return run.write_all(tables)["sign_ups"]


def _filter_calls_before_accepted(
    calls_df: DataFrame, accepted_df: DataFrame
) -> DataFrame:
    """Keep calls that precede every accepted call with the same username or email."""
    order_key = struct(*CALL_ORDER)
    remaining_df = calls_df
    for name in UNIQUE_FIELDS:
        accepted_keys_df = accepted_df.select(name, order_key.alias("taken_at"))
        remaining_df = join_lookup(
            remaining_df, accepted_keys_df, [name], "left", keys_like=calls_df
        )
        is_before_accepted = col("taken_at").isNull() | (order_key < col("taken_at"))
        remaining_df = remaining_df.filter(is_before_accepted).drop("taken_at")
    return remaining_df


def apply_role_changes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest valid role change to each account; a null role clears the current one.

    Calls with an unknown user or a role that is too long are rejected to ``refused_changes``.
    """
    accounts_df = _read_current_accounts(spark, tables_dir, output_dir)
    calls_df = checkpoint_df(
        _read_distinct_calls(spark, tables_dir, "set_role", "user_id", "new_role")
    )
    is_too_long = coalesce(length("new_role") > MAX_ROLE, lit(False))
    latest_role = max_by("new_role", struct(*CALL_ORDER)).alias("new_role")
    changes_df = (
        calls_df.filter(~is_too_long)
        .groupBy("user_id")
        .agg(latest_role, count("*").alias("n"))
    )
    updated_df = accounts_df.join(changes_df, "user_id", "left").withColumns(
        {
            "user_role": expr("if(n IS NULL, user_role, new_role)"),
            "n_changes": zeroifnull("n"),
        }
    )

    known_users_df = accounts_df.select("user_id", lit(True).alias("is_known"))
    reason = when(col("is_known").isNull(), "unknown user").when(
        is_too_long, "role too long"
    )
    validated_df = join_lookup(
        calls_df, known_users_df, ["user_id"], "left"
    ).withColumn("reason", reason)
    with Run(spark, output_dir) as run:
        written_tables = run.write_all(
            {
                "app_users": updated_df.select(*accounts_df.columns, "n_changes"),
                "refused_changes": validated_df.filter("reason IS NOT NULL").drop(
                    "is_known"
                ),
            }
        )
        run.report(refused_changes=written_tables["refused_changes"].count())
    return written_tables["app_users"]
