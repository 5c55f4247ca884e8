"""Small test corpora. All texts, names, addresses and numbers in these tests are synthetic."""

import random
import re

from riskloom.operators.small import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, source string, lang string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block key owner node root value unit size words copies row name place shard item bin length "
    "offset piece start score toxic quality kept tokenizer n_tokens count text_hash spans"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "Ünï cödé 字 😀 \x00 \x1f"),
    (9007, "ünï cödé 字 😀 \x00 \x1f"),
    (9008, "the very same row twice"),
    (9008, "the very same row twice"),
    (9009, "one id"),
    (9009, "for two texts"),
    (None, "no id at all"),
    (-(2**63), "x" * 70_000),
]


def generate_text(seed, n_words, vocab_size=50_000) -> str:
    rng = random.Random(seed)
    return " ".join(_make_word(int(vocab_size ** rng.random())) for _ in range(n_words))


def _make_word(word_id: int) -> str:
    syllables = ("ba", "ce", "di", "fo", "gu", "la", "me", "ni", "po", "ru")
    return "".join(syllables[int(digit)] for digit in str(word_id))


def words_of(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text) -> str:
    return (text or "").encode().lower().decode()


def documents(spark, rows, n_partitions=3):
    """Build a DataFrame from null-padded positional rows, adding columns with conflicting names."""
    df = create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(n_partitions)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
