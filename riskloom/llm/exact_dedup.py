"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

The leading bits of a text's hash select a *directory* slot, which points to a *bucket*: a key range
processed by one task (its owner) and stored in one file. A bucket over capacity is split in two,
and the directory doubles if that bucket's local depth equals the global depth. The owner groups
rows by their full text, so hash collisions remain separate entries in a *chain*.

Splitting cannot separate duplicates of the same text. Skewed keys are therefore salted so that
their rows *overflow* to as many other owners as needed, and the few resulting partial entries are
merged when the index is read. All row-level processing uses built-in SQL functions.
"""

from __future__ import annotations

import json
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    from_json,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    translate,
    when,
    xxhash64,
)

from riskloom.llm.corpus import select_texts
from riskloom.operators.layout import MAX_BROADCAST_ROWS, choose_shuffle_partitions
from riskloom.operators.small import collect_bounded
from riskloom.session import checkpoint_df
from riskloom.sources import files
from riskloom.sources.runs import Run, find_latest_run, resolve_output_dir

BUCKET_BYTES = 128 * 2**20
MAX_DEPTH = 20

_DIRECTORY = "directory.json"
_ENTRY_SCHEMA = (
    "key bigint, link int, text string, doc_ids array<bigint>, overflows int"
)
_ROW_OVERHEAD_BYTES = 64
_BITS_PER_COUNT = 6
_PAGES_PER_BUCKET = 8


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def _key_prefix(n_bits: int) -> Column:
    return shiftrightunsigned("key", 64 - n_bits).cast("int") if n_bits else lit(0)


@dataclass
class Directory:
    """Maps each slot to its bucket's local depth and to the run that stores the bucket.

    There are at most ``2 ** MAX_DEPTH`` slots. At that depth buckets grow instead of splitting.
    """

    local_depths: list[int] = field(default_factory=lambda: [0])
    holders: list[int] = field(default_factory=lambda: [0])
    runs: list[str] = field(default_factory=list)

    @property
    def depth(self) -> int:
        return len(self.local_depths).bit_length() - 1

    def bucket_numbers(self) -> list[int]:
        spans = (1 << self.depth - local_depth for local_depth in self.local_depths)
        return [
            n - 1
            for n in accumulate(slot % span == 0 for slot, span in enumerate(spans))
        ]

    def look_up(self, slot_values: Iterable[int]) -> Column:
        """Return the value in ``slot_values`` for the slot that each row's ``key`` maps to."""
        lookup_table = from_json(lit(json.dumps(list(slot_values))), "array<int>")
        return get(lookup_table, _key_prefix(self.depth))

    def split_overfull(
        self, prefix_sizes: Mapping[int, int], bits: int, capacity: int
    ) -> bool:
        """Split buckets given the size of each ``bits``-bit prefix; return whether all now fit."""
        while True:
            bucket_sizes = Counter()
            for prefix, size in prefix_sizes.items():
                depth = self.local_depths[prefix >> bits - self.depth]
                bucket_sizes[prefix >> bits - depth, depth] += size
            oversized = [
                bucket for bucket, size in bucket_sizes.items() if size > capacity
            ]
            splittable = [
                (prefix, depth) for prefix, depth in oversized if depth < bits
            ]
            if not splittable:
                return not oversized
            for prefix, depth in splittable:
                if depth == self.depth:
                    self._double()
                span = 1 << self.depth - depth
                self.local_depths[prefix * span : (prefix + 1) * span] = [
                    depth + 1
                ] * span

    def _double(self) -> None:
        self.local_depths = [depth for depth in self.local_depths for _ in range(2)]
        self.holders = [run_index for run_index in self.holders for _ in range(2)]


class HashIndex:
    """Persistent index that stores each distinct text once, along with its document ids.

    Texts are compared bytewise after ASCII lowercasing; null is treated as empty. Buckets hold at
    most ``bucket_bytes``, or less if needed to keep all cores busy. Reducing ``key_bits`` only
    lengthens the collision chains; an index must always be opened with the same value.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 64,
    ):
        self.spark = spark
        self.folder = resolve_output_dir(spark, index_dir)
        self.bucket_bytes = bucket_bytes
        self.key_bits = key_bits

    def directory(self) -> Directory:
        run = find_latest_run(self.spark, self.folder)
        return Directory(
            **files.read_json(self.spark, f"{run}/{_DIRECTORY}") if run else {}
        )

    def add(self, docs: DataFrame) -> None:
        """Insert all rows as a new run. Buckets that receive no rows are not rewritten."""
        texts = select_texts(docs).withColumn("text", fold_ascii_case(col("text")))
        key = shiftleft(xxhash64("text"), 64 - self.key_bits).alias("key")
        rows = texts.select(key, "text", array("doc_id").alias("doc_ids"))
        directory = self.directory()
        key_sizes = _bytes_per_key(rows)
        if directory.runs:
            touched = self._touched_slots(directory, key_sizes)
            existing = self._entries(directory).filter(directory.look_up(touched) == 1)
            rows = rows.union(existing.select(rows.columns))
            key_sizes = _bytes_per_key(rows)
            directory.holders = [
                len(directory.runs) if is_touched else run_index
                for run_index, is_touched in zip(directory.holders, touched)
            ]

        (n_bytes,) = key_sizes.agg(F.sum("n_bytes")).first()
        capacity = min(
            self.bucket_bytes, 2 * (n_bytes or 0) // choose_shuffle_partitions(docs)
        )
        page_bytes = max(capacity // _PAGES_PER_BUCKET, _ROW_OVERHEAD_BYTES)
        _split_full_buckets(directory, key_sizes, page_bytes)
        with Run(self.spark, self.folder) as run:
            entries = _build_bucket_entries(rows, directory, key_sizes, page_bytes)
            entries.write.parquet(
                run.path("entries"), partitionBy="overflows", compression="zstd"
            )
            directory.runs.append(run.name)
            files.write_json(
                self.spark, run.path(_DIRECTORY), asdict(directory), indent=None
            )

    def entries(self) -> DataFrame:
        """Read entries: ``key``, ``link`` (chain position), ``text``, ``doc_ids``, ``overflows``."""
        return self._entries(self.directory())

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text`` per indexed row.

        Each group keeps its largest id, which is null only if all ids are null. Exactly one row per
        group is ``kept``, even if that id is duplicated. ``text`` is the normalized text.
        """
        entries = self.entries().withColumns(
            {
                "keep_id": array_max("doc_ids"),
                "group_size": F.size("doc_ids").cast("bigint"),
            }
        )
        unsalted = entries.filter("overflows = 0").withColumn("leads", lit(True))
        pages = entries.filter("overflows = 1")
        # A text has at most one overflow page per owner, so the directory size bounds each window.
        by_text = Window.partitionBy("key", "text")
        group_stats = pages.select(
            "key",
            "owner",
            "link",
            F.max("keep_id").over(by_text).alias("keep_id"),
            F.sum("group_size").over(by_text).alias("group_size"),
            (row_number().over(by_text.orderBy(desc("keep_id"), "owner")) == 1).alias(
                "leads"
            ),
        )
        salted = pages.drop("keep_id", "group_size").join(
            group_stats, ["key", "owner", "link"]
        )
        members = unsalted.unionByName(salted).select(
            "*", posexplode("doc_ids").alias("at", "doc_id")
        )
        is_kept = (col("leads") & (col("at") == 0)).alias("kept")
        return members.select("doc_id", "keep_id", "group_size", is_kept, "text")

    def _entries(self, directory: Directory) -> DataFrame:
        if not directory.runs:
            raise FileNotFoundError(f"Nothing has been added to {self.folder}")

        def read_run(run_index: int) -> DataFrame:
            path = f"{self.folder}/{directory.runs[run_index]}/entries"
            run_entries = self.spark.read.schema(f"owner int, {_ENTRY_SCHEMA}").parquet(
                path
            )
            return run_entries.filter(directory.look_up(directory.holders) == run_index)

        return reduce(
            DataFrame.unionByName, map(read_run, sorted(set(directory.holders)))
        )

    def _touched_slots(self, directory: Directory, keys: DataFrame) -> list[int]:
        buckets = directory.bucket_numbers()
        rows = collect_bounded(
            keys.select(directory.look_up(buckets)).distinct(), len(buckets)
        )
        touched_buckets = {bucket for (bucket,) in rows}
        return [int(bucket in touched_buckets) for bucket in buckets]


def _bytes_per_key(df: DataFrame) -> DataFrame:
    n_bytes = octet_length("text") + _ROW_OVERHEAD_BYTES * F.size("doc_ids").cast(
        "bigint"
    )
    return checkpoint_df(df.groupBy("key").agg(F.sum(n_bytes).alias("n_bytes")))


def _split_full_buckets(
    directory: Directory, key_sizes: DataFrame, page_bytes: int
) -> None:
    """Split buckets until all fit. Key sizes are capped at one page, since the rest overflows."""
    size = F.sum(least("n_bytes", lit(page_bytes)))
    while True:
        bits = min(directory.depth + _BITS_PER_COUNT, MAX_DEPTH)
        sizes = dict(
            collect_bounded(key_sizes.groupBy(_key_prefix(bits)).agg(size), 2**bits)
        )
        all_fit = directory.split_overfull(sizes, bits, _PAGES_PER_BUCKET * page_bytes)
        if all_fit or bits == MAX_DEPTH:
            return


def _build_bucket_entries(
    df: DataFrame, directory: Directory, key_sizes: DataFrame, page_bytes: int
) -> DataFrame:
    """Partition rows by owner and build one entry per owner and text, in a single shuffle."""
    buckets = directory.bucket_numbers()
    n_owners = buckets[-1] + 1
    # Any key left out of this list is too small a fraction of the data to cause a straggler task.
    skewed_keys = key_sizes.filter(col("n_bytes") > page_bytes).orderBy(
        desc("n_bytes"), "key"
    )
    page_counts = skewed_keys.limit(MAX_BROADCAST_ROWS).select(
        "key", ceil(col("n_bytes") / page_bytes).alias("n_pages")
    )
    salt = pmod(xxhash64("doc_ids", spark_partition_id()), coalesce("n_pages", lit(1)))
    assigned = df.join(broadcast(page_counts), "key", "left").withColumns(
        {
            "owner": ((directory.look_up(buckets) + salt) % n_owners).cast("int"),
            "overflows": col("n_pages").isNotNull().cast("int"),
        }
    )
    doc_ids = sort_array(flatten(collect_list("doc_ids")), asc=False).alias("doc_ids")
    partitioned = assigned.repartitionById(n_owners, "owner")
    entries = partitioned.groupBy("key", "owner", "overflows", "text").agg(doc_ids)
    chain_window = Window.partitionBy("overflows", "key", "owner").orderBy("text")
    return entries.withColumn("link", row_number().over(chain_window))


def exact_duplicate_groups(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Add the documents to an index, by default a new one, and return :meth:`HashIndex.groups`."""
    index = HashIndex(docs.sparkSession, index_dir)
    index.add(docs)
    return index.groups()
