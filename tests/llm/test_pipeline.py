"""The toxic term in these tests is made up."""

from collections import Counter

import pytest

import corpus_pipeline
from riskloom.operators.small import create_local_df
from riskloom.sources.runs import read_latest
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

CLEAN_ROWS = [(n, generate_text(n, 80), "abc"[n % 3]) for n in range(120)]
TOXIC_ROWS = [
    (n, f"{generate_text(n, 60)} zorgle zorgle", "a") for n in range(200, 230)
]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[0][1].upper(), "a"),
    (301, f"{CLEAN_ROWS[1][1]} more", "b"),
    (1, f"so {CLEAN_ROWS[1][1]}", "b"),
]


def run_stages(spark, base_dir, rows):
    docs_df = documents(spark, rows)
    docs_df.write.parquet(f"{base_dir}/documents.parquet")
    labels = [
        (row[0], 1, int(row in TOXIC_ROWS))
        for row in [*CLEAN_ROWS[:80], *TOXIC_ROWS[:20]]
    ]
    labels_schema = "doc_id bigint, quality int, toxic int"
    create_local_df(spark, labels, labels_schema).write.parquet(
        f"{base_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(base_dir), f"{base_dir}/output")
    stage_dfs = [
        read_latest(spark, f"{base_dir}/output", name)
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def ids(rows):
    return Counter(row[0] for row in rows)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rows = [*CLEAN_ROWS, *TOXIC_ROWS, *DUPLICATE_ROWS, *EDGE_CASE_ROWS]
    filtered, exact_deduped, near_deduped, mixed, packed = run_stages(
        spark, tmp_path, rows
    )
    assert ids(rows) - ids(filtered) == ids(TOXIC_ROWS)
    assert ids(filtered) - ids(exact_deduped) == Counter([0, 9001, 9004, 9008])
    assert ids(exact_deduped) - ids(near_deduped) == Counter([1, 301])
    assert set(mixed) < set(near_deduped) < set(exact_deduped) < set(filtered)
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["a"] / source_counts["c"] == pytest.approx(5, rel=0.1)
    assert ids(row for row in packed if row.piece == 0) == ids(mixed)


def test_exact_dedup_supports_non_orderable_columns(spark):
    docs_df = documents(spark, [(1, "twice", "b"), (1, "twice", "a"), (2, "once", "c")])
    tagged_df = docs_df.selectExpr("*", "map('from', source) AS tags")
    deduped = (
        corpus_pipeline.drop_exact_duplicates(spark, tagged_df, "")
        .sort("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.tags) for row in deduped] == [
        (1, {"from": "a"}),
        (2, {"from": "c"}),
    ]


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    assert run_stages(spark, tmp_path, []) == [[]] * 5
