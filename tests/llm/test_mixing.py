from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm.mixing import assign_blocks_to_shards, plan_mix, source_targets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    words_of,
)

SOURCES = ["web"] * 12 + ["Books"] + ["code"] * 4 + ["école"] * 3
ROWS = [
    *((n, generate_text(n, 5 + n % 40), SOURCES[n % 20]) for n in range(600)),
    (700, "", "blank"),
    *EDGE_CASE_ROWS,
]


def test_source_targets_redistributes_excess_above_max_epochs():
    sizes = {"tiny": 10, "small": 100, "large": 890, "unwanted": 50}
    targets = source_targets(
        sizes, {"tiny": 5, "small": 2, "large": 1}, 1_000, max_epochs=3
    )
    assert targets == {"tiny": 30, "small": 300, "large": 670, "unwanted": 0}


def test_every_source_meets_its_target_with_whole_documents(spark, as_if_large):
    usage = plan_mix(
        documents(spark, ROWS), [5, 2, 1], block_words=50, shard_words=900
    ).usage()
    rows = usage.collect()
    by_source = defaultdict(list)
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        (doc_id, len(words_of(text))) for doc_id, text, *_ in ROWS
    )
    for row in rows:
        by_source[row.source].append(row)
    targets = {
        source: source_rows[0].target for source, source_rows in by_source.items()
    }
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert (
        targets["Books"] == 3 * by_source["Books"][0].source_size
        and targets["blank"] == 0
    )
    assert [targets["web"] / 5, targets["école"] / 2] == pytest.approx(
        [targets["code"]] * 2
    )
    for source, source_rows in by_source.items():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 44 / 2
        epoch_counts = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert (
            epoch_counts <= {0, 1, 2, 3} and max(epoch_counts) - min(epoch_counts) <= 1
        )


def test_shards_mix_and_shuffle_sampled_rows_independently_of_partitioning(spark):
    def build_shards(n_partitions, **options):
        docs = documents(spark, ROWS, n_partitions)
        mix = plan_mix(
            docs, {"web": 1, "code": 1}, block_words=20, shard_words=3_000, **options
        )
        assert mix.shards(docs).columns == docs.columns
        return mix, mix.shards(docs).rdd.glom().collect()

    mix, shards = build_shards(3)
    expected_counts = {
        row.doc_id: row.taken // row.size
        for row in mix.usage().filter("taken > 0").collect()
    }
    assert (
        Counter(row.doc_id for shard in shards for row in shard) == expected_counts
        and len(shards) == 5
    )
    for shard in shards:
        is_web_word = [row.source == "web" for row in shard for _ in row.text.split()]
        assert 0.35 < np.mean(is_web_word) < 0.65
        assert (
            sum(
                row.source != next_row.source for row, next_row in zip(shard, shard[1:])
            )
            > len(shard) / 3
        )
    assert shards == build_shards(7)[1] != build_shards(3, seed=1)[1]


def test_duplicate_rows_are_sampled_individually_and_spread_across_shards(
    spark, as_if_large
):
    docs = documents(spark, [*ROWS, *[(None, generate_text("crowd", 10), "web")] * 900])
    docs = docs.selectExpr("*", "map('kind', 'extra') AS tags")
    mix = plan_mix(
        docs, {"web": 2, "code": 1}, share=0.5, block_words=20, shard_words=3_000
    )
    web_rows = mix.usage().filter("source = 'web'").collect()
    assert (
        len(web_rows) == 360 + 900
        and abs(sum(row.taken for row in web_rows) - web_rows[0].target) <= 44 / 2
    )
    shards = mix.shards(docs).rdd.glom().collect()
    duplicates_per_shard = [
        sum(row.doc_id is None for row in shard) for shard in shards
    ]
    assert 10 * sum(duplicates_per_shard) == sum(
        row.taken for row in web_rows if row.doc_id is None
    )
    assert (
        len(shards) == 4 and min(duplicates_per_shard) > max(duplicates_per_shard) / 2
    )


def test_blocks_are_assigned_exactly_once_and_randomly_to_balanced_shards(spark):
    quotas = [20_000, 0, 9_000, 1, 1_000]
    n_shards = 300
    assignments = assign_blocks_to_shards(spark, quotas, n_shards, seed=1).collect()
    assert sorted(row[:2] for row in assignments) == [
        (s, b) for s, n in enumerate(quotas) for b in range(n)
    ]
    assert set(Counter(row.shard for row in assignments).values()) == {100, 101}
    blocks, shards = np.transpose(
        [row[1:] for row in assignments if row.source_no == 0]
    )
    assert np.bincount(shards).var() == pytest.approx(100 * 2 / 3 * 1 / 3, rel=0.25)
    assert abs(np.corrcoef(blocks, shards)[0, 1]) < 0.05


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_produces_empty_shards(spark, rows):
    mix = plan_mix(documents(spark, rows), [1])
    assert mix.usage().collect() == [(1, 0, 0, 0.0, 0, None)] * len(rows)
    assert mix.shards(documents(spark, rows)).isEmpty()
