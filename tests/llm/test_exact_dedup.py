import re
from collections import Counter, defaultdict

import pytest

from riskloom.llm.exact_dedup import Directory, HashIndex, exact_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    sort_rows,
    generate_text,
)

ROWS = [
    *((n, generate_text(n % 150, 20)) for n in range(200)),
    *(
        (n, "A Third Of All Rows " * 5 if n % 2 else "a third of all rows " * 5)
        for n in range(300, 420)
    ),
    (419, "A third of all rows " * 5),
    *EDGE_CASE_ROWS,
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, text)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("key_bits", [64, 6, 1])
def test_groups_by_text_bytes_despite_hash_collisions(spark, key_bits):
    index = HashIndex(spark, bucket_bytes=20_000, key_bits=key_bits)
    index.add(documents(spark, ROWS))
    assert sort_rows(index.groups().collect()) == sort_rows(brute_force_dedup(ROWS))
    assert index.entries().where("link > 1").isEmpty() == (key_bits == 64)


def test_index_is_range_partitioned_and_splits_hot_keys(spark):
    index = HashIndex(spark, bucket_bytes=8_000)
    index.add(documents(spark, ROWS))
    entries = sorted(index.entries().collect(), key=lambda entry: entry.key % 2**64)
    owners = [entry.owner for entry in entries if not entry.overflows]
    assert owners == sorted(owners) and len(set(owners)) >= 4
    page_sizes = [
        len(entry.doc_ids) for entry in entries if entry.text.startswith("a third")
    ]
    assert sum(page_sizes) == 121 and max(page_sizes) < 50


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = Directory()
    assert directory.split_overfull(
        {0b000: 6, 0b001: 6, 0b011: 3, 0b110: 9}, bits=3, capacity=10
    )
    assert directory.local_depths == [3, 3, 2, 2, 1, 1, 1, 1]
    assert directory.bucket_numbers() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert not directory.split_overfull(
        {0b100: 6, 0b111: 6, 0b000: 11}, bits=3, capacity=10
    )
    assert directory.local_depths == [3, 3, 2, 2, 2, 2, 2, 2]


def test_deduplicates_across_batches_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    for batch in (ROWS[1:60], ROWS[60:], ROWS[:1], []):
        index = HashIndex(spark, str(tmp_path), bucket_bytes=8_000)
        index.add(documents(spark, batch))
    assert sort_rows(index.groups().collect()) == sort_rows(brute_force_dedup(ROWS))
    slots_by_run = Counter(index.directory().holders)
    assert slots_by_run[1] > slots_by_run[2] > 0 == slots_by_run[3]


def test_empty_input_has_no_groups_and_plan_has_no_python_udfs(spark, capsys):
    groups = exact_duplicate_groups(documents(spark, []))
    groups.explain()
    assert groups.isEmpty() and not re.search(
        "Python|Pandas|Arrow", capsys.readouterr().out
    )
