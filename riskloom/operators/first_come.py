"""First-come, first-served conflict resolution for claims on multiple unique fields.

Processed sequentially, a claim is accepted unless an earlier *accepted* claim has the same value in
any field, so dependency chains can be arbitrarily long. Each iteration has two exact steps:

- A distributed aggregation accepts each claim that is the earliest for all of its fields, and the
  claims that conflict with it are rejected. This resolves nearly all claims, including hot keys.
- The remaining claims form conflict chains, each inherently sequential but independent of the
  others. They are found as connected components and replayed in parallel. For very long chains, an
  iteration replays a bounded number of the earliest claims, which later claims can't affect.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from riskloom.operators.components import connected_components
from riskloom.operators.layout import join_lookup
from riskloom.operators.ordering import with_row_number
from riskloom.session import checkpoint_df

MAX_REPLAYED_CLAIMS = 1_000_000


def drop_conflicting_claims(
    claims_df: DataFrame, existing_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Drop claims that match a row of ``existing_df`` on any of ``fields``."""
    remaining_df = claims_df
    for name in fields:
        remaining_df = join_lookup(
            remaining_df,
            existing_df.select(name),
            [name],
            "left_anti",
            keys_like=claims_df,
        )
    return remaining_df.select(claims_df.columns)


def resolve_claims(
    claims_df: DataFrame,
    fields: Sequence[str],
    order_by: Sequence[str],
    max_replayed: int = MAX_REPLAYED_CLAIMS,
) -> DataFrame:
    """Return the accepted claims. ``order_by`` must be unique per claim; no column may be null."""
    pending_df = checkpoint_df(claims_df.select(*order_by, *fields))
    accepted_dfs = []
    while True:
        accepted_dfs.append(checkpoint_df(_earliest_for_all_fields(pending_df, fields)))
        pending_df = checkpoint_df(
            drop_conflicting_claims(pending_df, accepted_dfs[-1], fields)
        )
        if pending_df.isEmpty():
            break
        chained_df = checkpoint_df(with_conflict_chain(pending_df, fields))
        if (
            chained_df.groupBy("chain")
            .count()
            .filter(col("count") > max_replayed)
            .isEmpty()
        ):
            accepted_dfs.append(
                checkpoint_df(replay_claims(chained_df, fields, order_by))
            )
            break
        earliest_df = with_row_number(chained_df, order_by, "_place", ["chain"]).filter(
            f"_place <= {max_replayed}"
        )
        accepted_dfs.append(
            checkpoint_df(replay_claims(earliest_df.drop("_place"), fields, order_by))
        )
        pending_df = checkpoint_df(
            drop_conflicting_claims(pending_df, accepted_dfs[-1], fields)
        )
    return reduce(DataFrame.unionByName, accepted_dfs)


def _earliest_for_all_fields(claims_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    exploded_df = claims_df.select(
        struct(*claims_df.columns).alias("claim"),
        posexplode(array(*fields)).alias("field", "value"),
    )
    earliest_df = exploded_df.groupBy("field", "value").agg(
        F.min("claim").alias("claim")
    )
    return (
        earliest_df.groupBy("claim")
        .count()
        .filter(col("count") == len(fields))
        .select("claim.*")
    )


def with_conflict_chain(claims_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a ``chain`` ID shared by conflicting claims. A hash collision only merges two chains."""
    hashes = [xxhash64(lit(name), name) for name in fields]
    components_df = connected_components(
        claims_df.select(hashes[0].alias("one"), explode(array(*hashes)))
    )
    joined_df = join_lookup(
        claims_df.withColumn("node", hashes[0]), components_df, ["node"], "left"
    )
    return joined_df.select(*claims_df.columns, coalesce("root", "node").alias("chain"))


def replay_claims(
    chained_df: DataFrame, fields: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Process each conflict chain in order and return the accepted claims."""
    fields = list(fields)

    def filter_accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_chain, claimed_values = None, set()
        for batch in batches:
            accepted_mask = []
            for chain, claim in zip(
                batch["chain"].to_pylist(), batch.select(fields).to_pylist()
            ):
                if chain != current_chain:
                    current_chain, claimed_values = chain, set()
                accepted_mask.append(claimed_values.isdisjoint(claim.items()))
                if accepted_mask[-1]:
                    claimed_values.update(claim.items())
            yield batch.filter(pa.array(accepted_mask, pa.bool_()))

    sorted_df = chained_df.repartition("chain").sortWithinPartitions("chain", *order_by)
    return sorted_df.mapInArrow(filter_accepted, chained_df.schema).drop("chain")
