from statistics import NormalDist

import numpy as np
import pytest

from riskloom.operators.correlation import pairwise_correlations
from riskloom.operators.imputation import approximate_medians, exact_medians
from riskloom.operators.patients import unpack_features
from riskloom.operators.summaries import approximate_quantiles
from riskloom.plans import exploration, preparation
from riskloom.schemas import MEASURES
from riskloom.sources.runs import read_latest
from riskloom.sources.tables import read_table
from tests.support import read_json, read_rows, write_tables


def get_finite_values(patients, column_name):
    values = np.array([patient[column_name] for patient in patients], float)
    return values[np.isfinite(values)]


def assert_is_near_quantile(value, values, quantile):
    assert value in values
    assert (values < value).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values > value).sum() <= (1 - quantile + 0.001) * len(values) + 1


def test_approximate_summary_is_within_rank_error_bound(spark, sample_tables):
    patients = read_rows(sample_tables, "patients")
    rows = exploration.describe_patients_approx(spark, sample_tables).collect()
    assert len(rows) == 14
    for row in rows:
        values = get_finite_values(patients, row.column_name)
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert (row.mean, row.stddev) == pytest.approx(
            (values.mean(), values.std(ddof=1))
        )
        for quantile, value in {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}.items():
            assert_is_near_quantile(value, values, quantile)


def test_quantile_sketches_are_within_rank_error_bound_after_compaction(spark):
    df = spark.range(400_000, numPartitions=7).selectExpr(
        "pow(xxhash64(id) % 1000003, 3) AS x"
    )
    values = df.toArrow()["x"].to_numpy()
    for quantile, value in zip(
        [0.1, 0.5], approximate_quantiles(df, ["x"], [0.1, 0.5])["x"]
    ):
        assert_is_near_quantile(value, values, quantile)
    assert_is_near_quantile(approximate_medians(df, ["x"])["x"], values, 0.5)


@pytest.mark.parametrize("n_rows", [2, 6, 200_000, 200_001])
def test_medians_are_exact_whether_or_not_bounds_contain_both_middle_values(
    spark, n_rows
):
    df = spark.range(n_rows).selectExpr("xxhash64(id) / 7 AS smooth", "id % 2 AS coded")
    expected = df.toPandas().median().to_dict()
    assert exact_medians(df, df.columns) == pytest.approx(expected, rel=1e-14)


def test_summary_includes_empty_columns(spark, empty):
    rows = exploration.describe_patients_approx(spark, empty).collect()
    assert [row[1:] for row in rows] == [(0, *[None] * 7)] * 14


def test_approximate_imputation_uses_saved_medians(spark, sample_tables, tmp_path):
    patients = sorted(
        read_rows(sample_tables, "patients"), key=lambda patient: patient["id"]
    )
    imputed = sorted(
        preparation.impute_median_approx(spark, sample_tables, str(tmp_path)).collect()
    )
    medians = read_json(tmp_path, "run-000001/medians.json")
    for name in MEASURES:
        assert_is_near_quantile(medians[name], get_finite_values(patients, name), 0.5)
    for before, after in zip(patients, imputed, strict=True):
        missing = [
            name for name in MEASURES if not np.isfinite(np.float64(before[name]))
        ]
        assert after.n_filled == len(missing)
        assert all(
            after[name] == (medians if name in missing else before)[name]
            for name in MEASURES
        )


@pytest.mark.parametrize(
    "job", [preparation.impute_median_exact, preparation.impute_median_approx]
)
def test_imputation_leaves_all_missing_column_null(spark, tmp_path, job):
    tables = write_tables(
        tmp_path, patients=[{"id": 1, "age": 4, "bmi": np.nan}, {"id": 2}]
    )
    rows = sorted(job(spark, tables).select("id", "age", "bmi", "n_filled").collect())
    assert rows == [(1, 4.0, None, 0), (2, 4.0, None, 1)]


def test_qq_points_match_percentiles_and_line_passes_through_quartiles(spark, awkward):
    values = get_finite_values(read_rows(awkward, "patients"), "weight")
    rows = (
        exploration.normal_qq_points(spark, awkward)
        .where("column_name = 'weight'")
        .collect()
    )
    percents = range(1, 100)
    assert [row.sample_quantile for row in rows] == pytest.approx(
        np.percentile(values, percents)
    )
    assert [
        NormalDist().cdf(row.normal_quantile) * 100 for row in rows
    ] == pytest.approx(percents)
    assert rows[49].normal_quantile == 0
    for row in (rows[24], rows[74]):
        fitted_quantile = row.line_intercept + row.line_slope * row.normal_quantile
        assert fitted_quantile == pytest.approx(row.sample_quantile)


def test_correlation_handles_large_offsets_and_pairwise_constant_columns(spark):
    values = [(1e12 + n, -2.0 * n, 0.1, 1.0 * n) for n in range(30)]
    values += [(1e12 + n, -2.0 * n, 7.0, None) for n in range(30, 60)]
    df = spark.createDataFrame(values, ["offset", "falling", "step", "early"])
    pairs = pairwise_correlations(df, df.columns).collect()
    correlations = {(a, b): (n, r) for a, b, n, r in pairs}
    assert correlations["offset", "falling"] == (60, pytest.approx(-1, abs=1e-12))
    assert correlations["step", "early"] == correlations["early", "step"] == (30, None)


def test_exploration_writes_all_chart_datasets(spark, tiny_tables, tmp_path):
    exploration.explore_patients(spark, tiny_tables, str(tmp_path))
    counts = dict(
        summary=17,
        label_shares=2,
        density_curves=3000,
        qq_points=1485,
        correlations=225,
    )
    assert {
        name: read_latest(spark, str(tmp_path), name).count() for name in counts
    } == counts
    bins = read_latest(spark, str(tmp_path), "histograms").toPandas()
    areas = (
        (bins.density * (bins.bin_end - bins.bin_start)).groupby(bins.column_name).sum()
    )
    assert areas.tolist() == pytest.approx([1] * 15)
    first_ids = sorted(patient["id"] for patient in read_rows(tiny_tables, "patients"))[
        :5
    ]
    preview_rows = read_json(tmp_path, "run-000001/report.json")["first_rows"]
    assert [row["id"] for row in preview_rows] == first_ids


def test_feature_vectors_round_trip(spark, tiny_tables):
    unpacked = unpack_features(
        preparation.assemble_feature_vectors(spark, tiny_tables)
    ).collect()
    patients = {
        patient["id"]: patient for patient in read_rows(tiny_tables, "patients")
    }
    assert unpacked
    assert all(
        row[name] == patients[row.id][name] for row in unpacked for name in MEASURES
    )


def test_prepare_complete_cases_handles_schema_drift(
    spark, tiny_tables, tmp_path, caplog
):
    export_df = read_table(spark, tiny_tables, "patients").drop(
        "bmi", "bp_category_encoded"
    )
    export_df.selectExpr("*", "3 AS bp_category_encoded").write.parquet(
        f"{tmp_path}/patients.parquet"
    )
    result_df = preparation.prepare_complete_cases(
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    assert "bmi" not in result_df.columns and "bmi" in caplog.text
    assert {row.bp_category_numeric for row in result_df.collect()} == {3.0}
    report = read_json(tmp_path, "output/run-000001/report.json")
    assert (report["rows_before"], report["rows_after"]) == (
        export_df.count(),
        result_df.count(),
    )
