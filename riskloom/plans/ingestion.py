"""Ingestion jobs for clinic CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, lit, when

from riskloom.operators.csv_records import infer_columns, parse_records
from riskloom.schemas import KEY, MEASURES, PATIENT_TYPES
from riskloom.sources.csv_files import read_csv_lines
from riskloom.sources.runs import Run
from riskloom.sources.tables import read_table

__all__ = ["ingest_csv_files", "ingest_patient_csv", "csv_schema_report"]


def ingest_csv_files(
    spark: SparkSession, candidates: Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Load all CSV files under the first existing candidate path into one typed table.

    Fails if none of the paths exist or the selected path has no CSV files.
    """
    return _ingest(read_csv_lines(spark, candidates), output_dir)


def ingest_patient_csv(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a table of raw CSV lines into one typed table.

    Columns are matched to each file's header by name. A line with the wrong number of fields,
    a missing id or a type mismatch is quarantined with its file, line number, text and rejection
    reason. Every run is a full refresh, so reruns are idempotent.
    """
    return _ingest(read_table(spark, tables_dir, "patient_csv_lines"), output_dir)


def _ingest(lines: DataFrame, output_dir: str | None) -> DataFrame:
    is_accepted = col("reason").isNull()
    records = parse_records(lines, PATIENT_TYPES, KEY)
    records = records.withColumn("line_text", when(~is_accepted, col("line_text")))
    with Run(lines.sparkSession, output_dir) as run:
        accepted, rejected = run.write_routed("patients", records, is_accepted)
        run.report(
            rows=accepted.count(), columns=len(PATIENT_TYPES), rejected=rejected.count()
        )
    return accepted.drop("reason", "line_text")


def csv_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the schema of each CSV file and list its missing feature columns."""
    columns = infer_columns(read_table(spark, tables_dir, "patient_csv_lines"))
    return columns.withColumns(
        {
            "is_feature": col("column_name").isin(*MEASURES),
            "missing_features": array_except(lit(list(MEASURES)), "column_names"),
        }
    ).drop("column_names")
