"""Near-duplicate clustering using bottom-k MinHash sketches with a single hash function.

An inverted index maps each retained sketch value to a posting list of texts. Texts that share a
list are candidates, which are filtered by the sketch of their union and verified on their full
shingle sets. Only connected components are needed, not every edge, so no list is expanded into all
its pairs:

- Exact duplicates are indexed only once.
- Texts are sketched by shingle frequency level, estimated with a count-min sketch, and indexed only
  where enough overlap for a match is still possible. Boilerplate thus creates no long lists.
- List members are first compared with one pivot, which can connect any number of near duplicates.
- Remaining pairs are compared if they are in different components and their sizes allow a match.
  Long lists are split into tiles for this step and are never truncated.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.arrays import sizes_to_offsets
from riskloom.llm.corpus import text_hash
from riskloom.llm.count_min import BLOCK_BYTES, Blocks, CountMin, Levels
from riskloom.llm.shingles import Retained, Similarity
from riskloom.operators.components import connected_components
from riskloom.operators.layout import with_join_hint
from riskloom.session import checkpoint_df, materialise_as_table

TILE_SIDE = 2_000

_PROFILE_SCHEMA = (
    "doc_id bigint, node bigint, n_shingles bigint, digest binary, sketch binary, text binary, "
    "value array<bigint>, reach array<bigint>, slack array<bigint>"
)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Assign each input row to a group of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``leads`` and ``text_hash``.
    ``component_id`` is the lowest id in the connected component (null only if all ids are null),
    and ``kept`` flags the rows with that id. If different texts in a group share that id, ``leads``
    flags one of them and ``text_hash`` distinguishes them. A null or blank text has no shingles and
    forms its own group. Duplicate rows get identical results. ``block_bytes`` and ``tile_side``
    only affect partitioning.
    """
    sketch = CountMin.of(
        Blocks(docs, block_bytes),
        lambda rows: np.concatenate(similarity.hashed_sets(rows["text"])),
    )
    profiles = sketch.second_pass(
        lambda *args: _build_profiles(*args, similarity), _PROFILE_SCHEMA
    )
    is_indexed = col("digest").isNotNull()
    doc_key = struct(col("doc_id").isNull().alias("is_null"), "doc_id", text_hash())
    profiles = materialise_as_table(
        profiles.withColumns({"name": doc_key, "text": when(is_indexed, col("text"))})
    )
    indexed = profiles.filter(is_indexed)
    deduped = checkpoint_df(
        indexed.groupBy("digest").agg(
            F.min("node").alias("node"), F.min("name").alias("name")
        )
    )
    retained = inline(arrays_zip(*Retained._fields))
    entries = indexed.join(deduped, "node", "left_semi").select(
        "node", "n_shingles", retained
    )
    postings = checkpoint_df(_build_inverted_lists(entries, similarity))

    by_pair = postings.filter("node != pivot").groupBy(
        "node", col("pivot").alias("partner")
    )
    pivot_pairs = checkpoint_df(by_pair.agg(bool_or("fits_pivot").alias("fits")))
    roots = connected_components(
        _verify_pairs(pivot_pairs.filter("fits"), indexed, similarity)
    )
    unresolved = _with_root(
        _filter_unresolved_lists(postings, pivot_pairs, roots), roots
    )
    remaining_pairs = _pairs_across_groups(
        checkpoint_df(unresolved), similarity, tile_side
    )
    new_edges = checkpoint_df(
        _verify_pairs(checkpoint_df(remaining_pairs), indexed, similarity)
    )
    if not new_edges.isEmpty():
        roots = connected_components(roots.union(new_edges))

    components = checkpoint_df(_with_root(deduped, roots))
    canonical = checkpoint_df(
        components.groupBy("root").agg(F.min("name").alias("leader"))
    )
    grouped = indexed.join(
        components.join(canonical, "root").select("digest", "leader"), "digest"
    )
    singletons = profiles.filter(~is_indexed).withColumn("leader", col("name"))
    return grouped.unionByName(singletons).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
        "name = leader AS leads",
        "name.text_hash",
    )


def _build_profiles(
    block: pa.Table, get_levels: Levels, similarity: Similarity
) -> pa.Table:
    """Build one profile per text. Only possible duplicates get a digest, sketch and postings."""
    shingle_sets = similarity.hashed_sets(block["text"])
    offsets = sizes_to_offsets(list(map(len, shingle_sets)))
    all_levels = np.split(get_levels(np.concatenate(shingle_sets)), offsets[1:-1])

    def build_index_record(
        text: pa.Scalar, hashes: np.ndarray, levels: np.ndarray
    ) -> dict:
        if np.count_nonzero(levels > 1) < max(
            similarity.percent * len(hashes) / 100, 1
        ):
            return {}
        words = text.as_buffer().to_pybytes().lower().split()
        return {
            "digest": hashlib.sha256(b" ".join(words)).digest(),
            "sketch": (hashes[: similarity.sketch_size] >> 32)
            .astype(np.uint32)
            .tobytes(),
            **similarity.retained(hashes, levels)._asdict(),
        }

    records = list(map(build_index_record, block["text"], shingle_sets, all_levels))
    types = dict.fromkeys(("digest", "sketch"), pa.binary())
    types |= dict.fromkeys(Retained._fields, pa.list_(pa.int64()))
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": block["text"].cast(pa.binary()),
            "node": (block["block"][0].as_py() << 32) + np.arange(len(block)),
            "n_shingles": np.diff(offsets),
            **{
                name: pa.array([row.get(name) for row in records], types[name])
                for name in types
            },
        }
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _is_candidate_pair(other: str, similarity: Similarity) -> Column:
    """Check whether an entry and the one in struct column ``other`` can share enough shingles."""
    max_overlap = expr(f"least(reach, {other}.reach) + slack + {other}.slack")
    return similarity.suffices(
        max_overlap, col("n_shingles"), col(f"{other}.n_shingles")
    )


def _build_inverted_lists(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the entries that could match within their posting list, each with its ``pivot``.

    The pivot is the list member with the fewest rarer shingles; ties go to the shortest.
    """
    n_rarer = (col("n_shingles") - col("reach")).alias("rarer")
    bound_aggs = {"n_shingles": F.min, "reach": F.max, "slack": F.max}
    list_stats = entries.groupBy("value").agg(
        F.min(struct(n_rarer, "n_shingles", "node", "reach", "slack")).alias("first"),
        struct(*(agg(name).alias(name) for name, agg in bound_aggs.items())).alias(
            "ideal"
        ),
        count("*").alias("n_members"),
    )
    members = entries.join(checkpoint_df(list_stats.filter("n_members > 1")), "value")
    return members.filter(_is_candidate_pair("ideal", similarity)).select(
        *entries.columns,
        col("first.node").alias("pivot"),
        _is_candidate_pair("first", similarity).alias("fits_pivot"),
    )


def _filter_unresolved_lists(
    postings: DataFrame, pairs: DataFrame, roots: DataFrame
) -> DataFrame:
    """Keep the posting lists whose pivot is paired with a text in a different component."""
    joined = _with_root(pairs, roots).join(
        roots.toDF("partner", "partner_root"), "partner", "left"
    )
    unresolved = joined.filter("root != coalesce(partner_root, partner)")
    pivots = checkpoint_df(unresolved.selectExpr("partner AS pivot").distinct())
    return postings.join(with_join_hint(pivots, pivots.count()), "pivot", "left_semi")


def _pairs_across_groups(
    entries: DataFrame, similarity: Similarity, tile_side: int
) -> DataFrame:
    """Pair entries outside a list's largest group with the list's members, using a tiled join."""
    group_sizes = entries.groupBy("value", "root").count()
    list_stats = group_sizes.groupBy("value").agg(
        F.max(struct("count", "root")).alias("largest"),
        F.sum("count").alias("n_members"),
    )
    multi_group_lists = checkpoint_df(list_stats.filter("largest.count < n_members"))
    members = checkpoint_df(entries.join(multi_group_lists, "value"))
    n_cols = ceil(col("n_members") / tile_side)
    n_rows = ceil((col("n_members") - col("largest.count")) / tile_side)

    def assign_tile(n_tiles: Column) -> Column:
        return pmod(xxhash64("node"), n_tiles)

    def replicate(n_tiles: Column) -> Column:
        return explode(sequence(lit(0), n_tiles - 1))

    right = members.filter("root != largest.root").select(
        struct("node", "root", "n_shingles", "reach", "slack").alias("other"),
        "value",
        assign_tile(n_rows).alias("row"),
        replicate(n_cols).alias("column"),
    )
    left = members.select(
        "*", replicate(n_rows).alias("row"), assign_tile(n_cols).alias("column")
    )
    should_compare = expr(
        "root != other.root AND (root = largest.root OR node < other.node)"
    )
    pairs = left.join(right, ["value", "row", "column"])
    candidates = pairs.filter(should_compare & _is_candidate_pair("other", similarity))
    return candidates.select("node", col("other.node").alias("partner")).distinct()


def _verify_pairs(
    pairs: DataFrame, indexed: DataFrame, similarity: Similarity
) -> DataFrame:
    """Filter pairs by estimated, then exact similarity. Text is joined only after the estimate."""
    nodes = pairs.select(explode(array("node", "partner")).alias("node")).distinct()
    profiles = indexed.join(
        with_join_hint(nodes, 2 * pairs.count()), "node", "left_semi"
    )
    for column, matches in (
        ("sketch", similarity.sketches_agree),
        ("text", similarity.texts_agree),
    ):
        lookup = profiles.select("node", col(column).alias("one")).hint("merge")
        joined = pairs.join(lookup, "node").join(
            lookup.toDF("partner", "other"), "partner"
        )
        pairs = joined.filter(matches("one", "other")).select("node", "partner")
    return pairs
