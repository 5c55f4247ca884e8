"""Exploratory analysis of the patient table: summary statistics and chart data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from riskloom.functions.clinical import encode_pressure_level
from riskloom.operators import charts, summaries
from riskloom.operators.correlation import pairwise_correlations
from riskloom.operators.imputation import exact_medians, impute_missing
from riskloom.operators.small import create_local_df
from riskloom.operators.splitting import sample_by_key
from riskloom.operators.summaries import Moments, Percentiles
from riskloom.schemas import KEY, LABEL, MEASURES, PRESSURE_CODE
from riskloom.session import checkpoint_df
from riskloom.sources.runs import Run, collect_as_dicts
from riskloom.sources.tables import read_table

__all__ = [
    "explore_patients",
    "sample_patients",
    "describe_patients_approx",
    "profile_text_columns",
    "feature_histograms",
    "scaled_feature_histograms",
    "feature_density_curves",
    "normal_qq_points",
    "correlation_matrix",
]

CHART_COLUMNS = (*MEASURES, LABEL, PRESSURE_CODE)


def _read_patients_for_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    patients = read_table(spark, tables_dir, "patients")
    return patients.withColumn(PRESSURE_CODE, encode_pressure_level("bp_category"))


def explore_patients(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the data type, missing value counts and exact statistics of every column.

    Also reports the first rows and writes the label distribution, histograms, density curves, Q-Q
    points and correlations. All but the correlations are derived from one table of value counts.
    """
    chart_df = _read_patients_for_charts(spark, tables_dir)
    patients = chart_df.drop(PRESSURE_CODE)
    counts = checkpoint_df(summaries.value_counts(chart_df, CHART_COLUMNS))
    percentiles = summaries.exact_percentiles(counts)
    moments = summaries.column_moments(chart_df, CHART_COLUMNS)
    n_labelled = moments[LABEL].n if LABEL in moments else None
    label_shares = counts.filter(col("column_name") == LABEL).select(
        col("value").cast("int").alias(LABEL),
        "n",
        (100 * col("n") / n_labelled).alias("share_pct"),
    )
    with Run(spark, output_dir) as run:
        run.report(first_rows=collect_as_dicts(patients.orderBy(KEY).limit(5)))
        written = run.write_all(
            {
                "summary": _build_column_summary(patients, moments, percentiles),
                "label_shares": label_shares,
                "histograms": _build_density_histograms(counts, percentiles),
                "density_curves": charts.density_curves(counts, moments),
                "qq_points": charts.qq_points(spark, percentiles),
                "correlations": pairwise_correlations(chart_df, CHART_COLUMNS),
            }
        )
    return written["summary"]


def _build_column_summary(
    patients: DataFrame,
    moments: Mapping[str, Moments],
    percentiles: Mapping[str, Percentiles],
) -> DataFrame:
    other_columns = [name for name in patients.columns if name not in CHART_COLUMNS]
    n_rows, *counts = patients.agg(count("*"), *map(count, other_columns)).first()
    present_counts = dict(zip(other_columns, counts)) | {
        name: m.n for name, m in moments.items()
    }

    def describe_column(name: str, data_type: str) -> list:
        n_missing = n_rows - present_counts.get(name, 0)
        missing_pct = 100 * n_missing / n_rows if n_rows else None
        row = [name, data_type, n_rows, n_rows - n_missing, n_missing, missing_pct]
        if name in moments:
            five_number_summary = percentiles[name].at[::25]
            row += [
                moments[name].mean,
                moments[name].sample_deviation,
                *five_number_summary,
            ]
        return row

    return create_local_df(
        patients.sparkSession,
        [describe_column(*column) for column in patients.dtypes],
        "column_name string, data_type string, n_rows bigint, n_present bigint, n_missing bigint, "
        "missing_pct double, mean double, stddev double, min_value double, p25 double, "
        "p50 double, p75 double, max_value double",
    )


def sample_patients(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01
) -> DataFrame:
    """Return a reproducible random sample of patients for inspection."""
    return sample_by_key(read_table(spark, tables_dir, "patients"), fraction)


def describe_patients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return exact moments and approximate quartiles (0.1% rank error) without sorting."""
    columns = (*MEASURES, LABEL)
    patients = read_table(spark, tables_dir, "patients")
    moments = summaries.column_moments(patients, columns)
    quartiles = summaries.approximate_quantiles(patients, columns, [0.25, 0.5, 0.75])

    def describe_column(name: str) -> tuple:
        if name not in moments:
            return name, 0
        stats = moments[name]
        five_number_summary = (stats.minimum, *quartiles[name], stats.maximum)
        return name, stats.n, stats.mean, stats.sample_deviation, *five_number_summary

    return create_local_df(
        spark,
        map(describe_column, columns),
        "column_name string, n bigint, mean double, stddev double, min_value double, p25 double, "
        "p50 double, p75 double, max_value double",
    )


def profile_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the null count, distinct count, mode and length statistics of each string column."""
    patients = read_table(spark, tables_dir, "patients")
    columns = [name for name, data_type in patients.dtypes if data_type == "string"]
    per_value = patients.unpivot([], columns, "column_name", "text").groupBy(
        "column_name", "text"
    )
    metrics = {
        "n_missing": "sum(if(text IS NULL, count, 0))",
        "n_distinct": "count(text)",
        "commonest": "min_by(text, struct(text IS NULL, -count, text))",
        "min_length": "min(length(text))",
        "max_length": "max(length(text))",
        "mean_length": "try_divide(sum(count * length(text)), sum(if(text IS NULL, 0, count)))",
    }
    per_column = per_value.count().groupBy("column_name")
    return per_column.agg(*(F.expr(expr).alias(name) for name, expr in metrics.items()))


def feature_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the non-empty bins of each numeric column's automatically binned density histogram."""
    counts = checkpoint_df(
        summaries.value_counts(
            _read_patients_for_charts(spark, tables_dir), CHART_COLUMNS
        )
    )
    return _build_density_histograms(counts, summaries.exact_percentiles(counts))


def _build_density_histograms(
    counts: DataFrame, percentiles: Mapping[str, Percentiles]
) -> DataFrame:
    ranges = {
        name: (stats.at[0], stats.at[100], charts.automatic_bin_count(stats))
        for name, stats in percentiles.items()
    }
    sample_sizes = [(name, stats.n) for name, stats in percentiles.items()]
    sizes_df = create_local_df(
        counts.sparkSession, sample_sizes, "column_name string, n bigint"
    )
    bins = charts.histograms(counts, ranges).join(broadcast(sizes_df), "column_name")
    return bins.withColumn("density", F.expr("n_values / (n * bin_width)")).drop(
        "n", "bin_width"
    )


def scaled_feature_histograms(
    spark: SparkSession, tables_dir: str, n_features: int = 5, n_bins: int = 30
) -> DataFrame:
    """Return histograms of the first features, imputed and standardised, to check preprocessing."""
    columns = MEASURES[:n_features]
    patients = read_table(spark, tables_dir, "patients")
    imputed = impute_missing(patients, exact_medians(patients, columns))
    moments = summaries.column_moments(imputed, columns)
    non_constant = {name: m for name, m in moments.items() if m.minimum < m.maximum}
    scaling_params = create_local_df(
        spark,
        [(name, m.mean, m.population_deviation) for name, m in non_constant.items()],
        "column_name string, mean double, deviation double",
    )
    ranges = {name: (m.minimum, m.maximum, n_bins) for name, m in non_constant.items()}
    values = summaries.unpivot_finite_values(imputed, columns).withColumn("n", lit(1))
    bins = charts.histograms(values, ranges, keep_empty=True)
    return bins.join(broadcast(scaling_params), "column_name").selectExpr(
        "column_name",
        "int(bin_no) AS bin_no",
        "(bin_start - mean) / deviation AS z_start",
        "(bin_end - mean) / deviation AS z_end",
        "n_values",
    )


def feature_density_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a 200-point kernel density estimate for each non-constant numeric column."""
    patients = _read_patients_for_charts(spark, tables_dir)
    moments = summaries.column_moments(patients, CHART_COLUMNS)
    return charts.density_curves(
        summaries.value_counts(patients, CHART_COLUMNS), moments
    )


def normal_qq_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return normal Q-Q plot points for each numeric column, using exact percentiles."""
    counts = summaries.value_counts(
        _read_patients_for_charts(spark, tables_dir), CHART_COLUMNS
    )
    return charts.qq_points(spark, summaries.exact_percentiles(counts))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return Pearson's r for each pair of numeric columns, using pairwise-complete rows."""
    return pairwise_correlations(
        _read_patients_for_charts(spark, tables_dir), CHART_COLUMNS
    )
