"""Helpers for writing small test tables and comparing results."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.schemas import MEASURES, TABLE_SCHEMAS

# Exercise large-data code paths on small inputs: many partitions and batches, no broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}
_JSON_COLUMNS = ("best_params", "summary_json")


def as_table(name, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Missing fields become null."""
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(tables_dir, **tables) -> str:
    """Append one Parquet part file to each named table under `tables_dir`."""
    for name, rows in tables.items():
        table_path = Path(tables_dir) / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            as_table(name, rows),
            table_path / f"part-{len(list(table_path.iterdir()))}.parquet",
        )
    return str(tables_dir)


def read_rows(tables_dir, name) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def read_json(*path):
    return json.loads(Path(*path).read_text())


def collect_records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(tables_dir, query) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[k], right[k]) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict], key_columns) -> None:
    """Assert rows are equal, ignoring row order, floating-point rounding and JSON formatting."""

    def normalize(rows):
        parsed = (
            {
                k: json.loads(v) if k in _JSON_COLUMNS and v else v
                for k, v in row.items()
            }
            for row in rows
        )
        return sorted(
            parsed, key=lambda row: [(row[k] is None, row[k]) for k in key_columns]
        )

    actual = normalize(actual)
    expected = normalize(expected)
    for actual_row, expected_row in zip(actual, expected):
        differences = {
            k: (v, expected_row[k])
            for k, v in actual_row.items()
            if not _is_close(v, expected_row[k])
        }
        assert not differences, f"{[actual_row[k] for k in key_columns]}: {differences}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, tables_dir, query, key_columns) -> None:
    expected = run_sql(tables_dir, query)
    assert df.columns == expected.column_names
    assert_same_rows(collect_records(df), expected.to_pylist(), key_columns)


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def load_trainable_patients(tables_dir):
    """Load patients with a valid label and finite measures as a pandas DataFrame indexed by id."""
    patients = (
        pq.read_table(f"{tables_dir}/patients.parquet").to_pandas().set_index("id")
    )
    has_finite_measures = np.isfinite(patients[list(MEASURES)].astype(float)).all(
        axis=1
    )
    return patients[patients.cardio.isin([0, 1]) & has_finite_measures]


def pairwise_auc(labels, scores) -> float:
    """Compute the exact AUC by comparing all positive-negative pairs."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return float((np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2)


def approx_rows(*rows) -> list:
    """Wrap expected rows in `pytest.approx` to tolerate floating-point rounding."""
    return [pytest.approx(row) for row in rows]


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator counting rows read, including rereads."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read
