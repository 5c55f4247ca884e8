from collections import Counter

import pyarrow as pa
import pytest

from riskloom.llm import count_min
from riskloom.llm.count_min import Blocks, CountMin
from riskloom.llm.substring_dedup import remove_repeats
from riskloom.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    words_of,
)

ROWS = [
    *(
        (
            n,
            f"{generate_text(n, n)} {generate_text('quote', 30 + n % 12)} {generate_text(-n - 0.5, 40)}",
        )
        for n in range(60)
    ),
    *((100 + n, generate_text("copy", 90)) for n in range(40)),
    (200, generate_text("copy", 90).replace(" ", " \n\t")),
    (201, generate_text("copy", 90).upper()),
    (202, f"{generate_text('echo', 35)} between {generate_text('echo', 35)} after"),
    (203, "again " * 35),
    (204, "and again " * 400),
    (205, generate_text("half", 20)),
    (206, generate_text("half", 20)),
    (207, generate_text("long", 30_000)),
    *EDGE_CASE_ROWS,
]


def brute_force_dedup(rows, width):
    def get_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(words_of(text)))
    for doc_id, text in rows:
        words = words_of(text)
        starts = [i for i, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = (
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), " ".join(remaining_words)


@pytest.mark.parametrize(
    ("width", "crowded_anchor"), [(35, 4_096), (35, 8), (3, 16), (1, 4)]
)
def test_removes_exactly_the_duplicate_ngrams(
    spark, as_if_large, width, crowded_anchor
):
    deduped_df = remove_repeats(documents(spark, ROWS), width, 5_000, crowded_anchor)
    assert sort_rows(deduped_df.collect()) == sort_rows(brute_force_dedup(ROWS, width))


def test_saturated_sketch_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(count_min, "COUNTERS_PER_KEY", 1)
    monkeypatch.setattr(count_min, "DEPTH", 1)
    deduped_df = remove_repeats(documents(spark, ROWS))
    assert sort_rows(deduped_df.collect()) == sort_rows(brute_force_dedup(ROWS, 35))


def test_sketch_never_underestimates_and_rarely_overestimates(spark):
    def estimate_word_levels(block, lookup_levels):
        words = split_words(block["text"])
        return pa.table(
            {
                "word": words.spellings(),
                "level": lookup_levels(words.hashes()).astype(int),
            }
        )

    blocks = Blocks(documents(spark, ROWS), block_bytes=5_000)
    sketch = CountMin.of(blocks, lambda block: split_words(block["text"]).hashes())
    levels = (
        sketch.second_pass(estimate_word_levels, "word binary, level bigint")
        .distinct()
        .collect()
    )
    counts = Counter(word.encode() for _, text in ROWS for word in words_of(text))
    errors = [level - counts[word].bit_length() for word, level in levels]
    assert len(levels) == len(counts) and sketch.n_shards > 8
    assert min(errors) == 0 and sum(error > 0 for error in errors) < len(errors) / 100


def test_identical_rows_do_not_skew_block_sizes(spark, as_if_large):
    rows = [*ROWS[:60], *[(None, generate_text("crowd", 40))] * 400, *[(7, None)] * 900]
    blocks = Blocks(documents(spark, rows), block_bytes=5_000)
    sizes = blocks.apply(
        lambda block: pa.table({"n": [len(block)]}), "n bigint"
    ).collect()
    assert (
        sum(n for (n,) in sizes) == len(rows)
        and max(sizes).n < 2 * len(rows) / blocks.n_blocks
    )
    deduped_df = remove_repeats(documents(spark, rows), block_bytes=5_000)
    assert sort_rows(deduped_df.collect()) == sort_rows(brute_force_dedup(rows, 35))


def test_all_passes_reuse_one_document_shuffle(spark, sample_tables, capsys):
    deduped_df = remove_repeats(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    )
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 2


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert remove_repeats(documents(spark, rows)).collect() == list(
        brute_force_dedup(rows, 35)
    )
