"""Versioned job outputs: one numbered directory per run, published atomically.

A job writes to a new directory such as ``<output_dir>/run-000001/`` and adds a completion marker
last. Readers only see finished runs, so a crash never exposes partial output, a rerun preserves the
previous result, and a job can read its last output while writing the next. Nothing is overwritten
or deleted; cleanup of old runs is left to the storage retention policy. Each output directory
supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import math
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when

from riskloom.operators.small import collect_bounded, create_local_df
from riskloom.session import run_in_parallel, get_persistent_dir
from riskloom.sources import files

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"
FINISHED_MARKER = "_FINISHED"
OUTCOME = "outcome"
ACCEPTED = "accepted"
REJECTED = "rejected"

# Last run number started by this process, keyed by output directory.
_last_started: dict[str, int] = {}


def outcome(is_accepted: Column) -> Column:
    """Build the partition column that marks each row as accepted or rejected (quarantined)."""
    return when(is_accepted, ACCEPTED).otherwise(REJECTED).alias(OUTCOME)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new output path that outlives the session."""
    return output_dir or f"{get_persistent_dir(spark)}/output-{uuid.uuid4().hex}"


def _run_folder(output_dir: str, number: int) -> str:
    return f"{output_dir}/run-{number:06d}"


def _iter_run_numbers(spark: SparkSession, output_dir: str) -> Iterator[int]:
    """Yield run numbers, newest first.

    Consecutive runs around the last known one are probed before falling back to a directory
    listing, so the cost of finding a stream's latest batch doesn't grow with the number of runs.
    """
    number, upper_bound = _last_started.get(output_dir), math.inf
    if number and files.exists(spark, _run_folder(output_dir, number)):
        while files.exists(spark, _run_folder(output_dir, number + 1)):
            number += 1
        while files.exists(spark, _run_folder(output_dir, number)):
            yield number
            number, upper_bound = number - 1, number
    matches = (
        re.fullmatch(r"run-(\d+)", name) for name in files.list_names(spark, output_dir)
    )
    run_numbers = (int(match[1]) for match in matches if match)
    yield from sorted(
        (number for number in run_numbers if number < upper_bound), reverse=True
    )


def iter_finished_runs(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield the directories of finished runs, newest first."""
    for number in _iter_run_numbers(spark, output_dir):
        run_dir = _run_folder(output_dir, number)
        if files.exists(spark, f"{run_dir}/{FINISHED_MARKER}"):
            yield run_dir


def find_latest_run(spark: SparkSession, output_dir: str) -> str | None:
    return next(iter_finished_runs(spark, output_dir), None)


def read_report(spark: SparkSession, run_dir: str) -> dict[str, Any]:
    return files.read_json(spark, f"{run_dir}/{REPORT_FILE}")


def read_latest(
    spark: SparkSession, output_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table from the latest finished run.

    If no run has finished and ``schema`` is given, return an empty DataFrame.
    """
    run_dir = find_latest_run(spark, output_dir)
    if run_dir is not None:
        return (spark.read.schema(schema) if schema else spark.read).parquet(
            f"{run_dir}/{name}"
        )
    if schema is None:
        raise FileNotFoundError(f"{output_dir} holds no finished run")
    return create_local_df(spark, [], schema)


def read_all_runs(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table across all finished runs, such as a stream's micro-batches."""
    paths = (f"{run_dir}/{name}" for run_dir in iter_finished_runs(spark, output_dir))
    return spark.read.parquet(*(path for path in paths if files.exists(spark, path)))


class Run:
    """Context manager for a run's output directory, published if the block exits without error."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = resolve_output_dir(spark, output_dir)
        number = _last_started[self.output_dir] = (
            next(_iter_run_numbers(spark, self.output_dir), 0) + 1
        )
        self.folder = _run_folder(self.output_dir, number)
        self.name = self.folder.rpartition("/")[2]
        self._figures: dict[str, Any] = {}

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.write_json(REPORT_FILE, self._figures)
            files.write_text(self.spark, self.path(FINISHED_MARKER), "")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def report(self, **metrics: Any) -> None:
        """Log metrics and record them for the run's ``report.json``."""
        log.info("%s: %s", self.folder, metrics)
        self._figures.update(metrics)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputation."""
        df.write.parquet(self.path(name), partitionBy=list(partition_by) or None)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        written_dfs = run_in_parallel(
            self.spark, lambda item: self.write(*item), tables.items()
        )
        return dict(zip(tables, written_dfs))

    def write_routed(
        self, name: str, df: DataFrame, is_accepted: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Write partitions ``outcome=accepted`` and ``outcome=rejected`` in a single pass."""
        written_df = self.write(name, df.select("*", outcome(is_accepted)), [OUTCOME])
        accepted_df = written_df.filter(col(OUTCOME) == ACCEPTED)
        rejected_df = written_df.filter(col(OUTCOME) == REJECTED)
        return accepted_df.drop(OUTCOME), rejected_df.drop(OUTCOME)

    def write_json(self, name: str, document: Any) -> None:
        files.write_json(self.spark, self.path(name), document)


def collect_as_dicts(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a small DataFrame as JSON-serialisable dictionaries for :meth:`Run.write_json`."""
    json_df = summary_df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    return [json.loads(json_str) for (json_str,) in collect_bounded(json_df)]
