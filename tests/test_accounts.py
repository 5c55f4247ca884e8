"""All names and addresses in these tests are synthetic."""

import uuid
from datetime import datetime

import pytest

from riskloom.operators.first_come import (
    resolve_claims,
    with_conflict_chain,
    replay_claims,
)
from riskloom.plans import accounts
from riskloom.sources.runs import read_latest
from tests.support import read_rows, write_tables


def register_sequentially(tables_dir):
    users = read_rows(tables_dir, "app_users")
    taken_usernames, taken_emails = (
        {user[field] for user in users} for field in ("username", "email")
    )
    calls = {
        (call["called_at"], call["call_id"]): (call["username"], call["email"])
        for call in read_rows(tables_dir, "account_calls")
        if call["call_kind"] == "register"
    }
    for (_, call_id), (username, email) in sorted(calls.items()):
        if not username or not email:
            status = "missing_field"
        elif username in taken_usernames or email in taken_emails:
            status = "exists"
        elif len(username) > 100 or len(email) > 255:
            status = "too_long"
        else:
            status = "accepted"
            taken_usernames.add(username)
            taken_emails.add(email)
        yield call_id, username, email, status


@pytest.mark.parametrize("tables", ["awkward", "sample_tables", "empty"])
def test_registration_matches_sequential_reference(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    statuses = accounts.register_accounts(spark, tables_dir).collect()
    assert sorted(statuses) == sorted(register_sequentially(tables_dir))


def test_exists_takes_precedence_over_too_long_once_email_is_taken(spark, tmp_path):
    usernames = ["x" * 101, "ada", "x" * 101]
    called_at = datetime(2026, 1, 1)
    calls = [
        (n, called_at, "register", name, "a@example.org")
        for n, name in enumerate(usernames)
    ]
    tables_dir = write_tables(tmp_path, account_calls=calls, app_users=[])
    statuses = sorted(accounts.register_accounts(spark, tables_dir).collect())
    assert [row.status for row in statuses] == ["too_long", "accepted", "exists"]


@pytest.mark.parametrize("max_replayed", [700, 10_000])
def test_long_conflict_chain_grants_alternate_claims(spark, as_if_large, max_replayed):
    key_exprs = ("string(id DIV 2) AS name", "string((id + 1) DIV 2) AS mail")
    claims_df = spark.range(2_000).selectExpr("id", *key_exprs)
    granted = resolve_claims(
        claims_df, ["name", "mail"], ["id"], max_replayed
    ).collect()
    assert sorted(row.id for row in granted) == list(range(0, 2_000, 2))


def test_independent_chains_are_replayed_across_partitions(spark, as_if_large):
    key_exprs = ("string(id DIV 2) AS name", "string((id + 1) DIV 2) AS mail")
    claims_df = spark.range(2_000).filter("id % 10 < 8").selectExpr("id", *key_exprs)
    key_columns = ["name", "mail"]
    chained_df = with_conflict_chain(claims_df, key_columns)
    partitions = replay_claims(chained_df, key_columns, ["id"]).rdd.glom().collect()
    assert chained_df.select("chain").distinct().count() == 200
    assert len(partitions) == 8 and max(map(len, partitions)) < 200
    granted_ids = sorted(row.id for rows in partitions for row in rows)
    assert granted_ids == [n for n in range(0, 2_000, 2) if n % 10 < 8]


def test_registration_and_role_changes_update_users_table_idempotently(
    spark, awkward, tmp_path
):
    output_dir = str(tmp_path)

    def read_users():
        return sorted(
            read_latest(spark, output_dir, "app_users").drop("n_changes").collect()
        )

    statuses_df = accounts.register_accounts(spark, awkward, output_dir)
    n_accepted = statuses_df.filter("status = 'accepted'").count()
    existing_users = [tuple(user.values()) for user in read_rows(awkward, "app_users")]
    new_users = [row for row in read_users() if row not in existing_users]
    assert len(read_users()) == len(existing_users) + n_accepted
    assert len({uuid.UUID(row.user_id) for row in new_users}) == n_accepted > 0
    assert {row.user_role for row in new_users} == {"user"}

    accounts.apply_role_changes(spark, awkward, output_dir)
    rejected_changes = read_latest(spark, output_dir, "refused_changes").collect()
    assert {row.reason for row in rejected_changes} == {"unknown user", "role too long"}
    users_before_rerun = read_users()
    assert set(new_users) < set(users_before_rerun)

    accounts.register_accounts(spark, awkward, output_dir)
    accounts.apply_role_changes(spark, awkward, output_dir)
    assert read_users() == users_before_rerun
