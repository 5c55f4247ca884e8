from collections import Counter

from riskloom.llm import copies
from riskloom.llm.copies import add_copy_index, explode_copies
from riskloom.operators.small import create_local_df
from tests.llm.corpora import sort_rows


def test_explode_copies_spreads_hot_key_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(copies, "MAX_COPIES_AT_ONCE", 70)
    counts = {"crowd": 10_001, "pair": 2, None: 1}
    counts_df = create_local_df(spark, counts.items(), "key string, copies bigint")
    rows = (
        explode_copies(counts_df, "key")
        .selectExpr("key", "copy", "spark_partition_id()")
        .collect()
    )
    expected = (
        (key, copy_index) for key, n in counts.items() for copy_index in range(n)
    )
    assert sort_rows(row[:2] for row in rows) == sort_rows(expected)
    partition_sizes = Counter(
        partition_id for key, _, partition_id in rows if key == "crowd"
    )
    assert len(partition_sizes) > 1 and max(partition_sizes.values()) < 2 * counts[
        "crowd"
    ] / len(partition_sizes)


def test_add_copy_index_preserves_rows_and_is_independent_of_partitioning(spark):
    rows = [
        *[("a", "x")] * 30,
        *[("a", None)] * 5,
        ("a", "y"),
        ("b", "x"),
        ("b", "x"),
        ("c", "z"),
    ]

    def collect_indexed_rows(n_partitions):
        df = create_local_df(spark, rows, "key string, extra string").repartition(
            n_partitions
        )
        keys_df = create_local_df(spark, [("a",)], "key string")
        return sort_rows(add_copy_index(df, keys_df).collect())

    actual = collect_indexed_rows(3)
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert sorted(copy_index for key, _, copy_index in actual if key == "a") == list(
        range(36)
    )
    assert {copy_index for key, _, copy_index in actual if key != "a"} == {0}
    assert actual == collect_indexed_rows(7)
