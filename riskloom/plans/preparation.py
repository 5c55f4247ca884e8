"""Feature preparation for patient records: imputation, encoding, vector assembly and scaling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnan, isnull, lit

from riskloom.functions.clinical import PRESSURE_LEVELS, encode_pressure_level
from riskloom.models.store import ModelFolder
from riskloom.operators import patients as cohort
from riskloom.operators.balancing import union_synthetic_rows, generate_smote_rows
from riskloom.operators.imputation import (
    approximate_medians,
    exact_medians,
    impute_missing,
)
from riskloom.operators.patients import ENCODED_LEVEL, assemble_features
from riskloom.operators.requests import (
    align_features,
    parse_distinct_requests,
    filter_valid_requests,
)
from riskloom.operators.scaling import Scaler
from riskloom.operators.small import count_by
from riskloom.operators.splitting import TEST, TRAIN, hold_out
from riskloom.operators.summaries import column_moments, most_frequent
from riskloom.schemas import FEATURES, KEY, LABEL, MEASURES, PRESSURE_CODE
from riskloom.sources.runs import Run
from riskloom.sources.tables import read_with_schema, read_table, table_path

__all__ = [
    "prepare_patients",
    "prepare_training_sets",
    "prepare_complete_cases",
    "encode_bp_category",
    "impute_median_exact",
    "impute_median_approx",
    "assemble_feature_vectors",
    "standardize_features",
    "scale_new_requests",
]

log = logging.getLogger(__name__)

MEDIANS_FILE = "medians.json"


def compute_training_medians(train_df: DataFrame) -> dict[str, float]:
    """Return each measure's approximate training median for imputation, or 0 if it has none."""
    return {
        name: median or 0.0
        for name, median in approximate_medians(train_df, MEASURES).items()
    }


def prepare_patients(
    spark: SparkSession, patients_path: str, output_dir: str | None = None
) -> DataFrame:
    """Split labelled patients, impute, encode and standardise them, and balance the training set.

    To avoid data leakage, the split comes first and the medians, scaler and SMOTE rows are computed
    from training rows only. Writes both sets, the medians, the scaler and the feature names.
    """
    patients = hold_out(
        cohort.filter_labelled(read_with_schema(spark, patients_path, "patients"))
    )
    is_training = col("split") == TRAIN
    medians = compute_training_medians(patients.filter(is_training))
    imputed = cohort.with_level_code(impute_missing(patients, medians))
    scaler = Scaler.fit(
        imputed.filter(is_training), FEATURES, sample=True, mute_constants=True
    )
    prepared = imputed.select(KEY, "split", LABEL, assemble_features(FEATURES))
    prepared = prepared.withColumn("features", scaler.apply())

    train_df = prepared.filter(is_training)
    counts_before = count_by(train_df, LABEL)
    balanced = union_synthetic_rows(
        train_df, generate_smote_rows(train_df, counts_before, col("features"))
    )
    splits = {
        TRAIN: balanced.withColumn("split", lit(TRAIN)),
        TEST: prepared.filter(~is_training).withColumn("synthetic", lit(False)),
    }
    with Run(spark, output_dir) as run:
        written = run.write_all(splits)
        run.write_json(MEDIANS_FILE, medians)
        ModelFolder(spark, run.folder).save_scaler(scaler)
        counts_after = count_by(written[TRAIN], LABEL)
        run.report(
            training_rows=sum(counts_after.values()),
            test_rows=written[TEST].count(),
            classes_before_balancing=counts_before,
            classes_after_balancing=counts_after,
        )
    return (
        written[TRAIN]
        .union(written[TEST])
        .select(KEY, "split", "synthetic", LABEL, "features")
    )


def prepare_training_sets(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`prepare_patients` on the ``patients`` table in ``tables_dir``."""
    return prepare_patients(spark, table_path(tables_dir, "patients"), output_dir)


def prepare_complete_cases(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table from complete cases, dropping patients with any missing value.

    Unknown blood pressure levels are imputed with the mode. The input is read with its own schema,
    so exports with missing feature columns or numeric levels are supported.
    """
    patients = spark.read.parquet(table_path(tables_dir, "patients"))
    missing_features = [
        name for name in (*MEASURES, ENCODED_LEVEL) if name not in patients.columns
    ]
    if missing_features:
        log.warning(
            "Going on without these features, which the input lacks: %s",
            missing_features,
        )
    missing_value_stats = patients.agg(
        count("*"),
        *(
            count_if(isnull(name) | isnan(name) if dtype == "double" else isnull(name))
            for name, dtype in patients.dtypes
        ),
    )
    n_rows, *n_missing = missing_value_stats.first()

    complete_cases = patients.dropna()
    features = [
        col(name).cast("double") for name in MEASURES if name not in missing_features
    ]
    level_counts = {}
    if ENCODED_LEVEL not in missing_features:
        complete_cases = cohort.with_level_code(complete_cases, unknown=None)
        level_counts = count_by(complete_cases, PRESSURE_CODE)
        known_codes = (code for code in level_counts if code is not None)
        mode_code = max(known_codes, key=level_counts.get, default=None)
        features.append(coalesce(PRESSURE_CODE, lit(mode_code)).alias(PRESSURE_CODE))

    with Run(spark, output_dir) as run:
        train_df = run.write(
            "training_table", complete_cases.select(KEY, *features, LABEL)
        )
        class_counts = count_by(train_df, LABEL)
        run.report(
            missing={name: n for name, n in zip(patients.columns, n_missing) if n},
            lacking_features=missing_features,
            rows_before=n_rows,
            rows_after=sum(class_counts.values()),
            unmapped_levels=level_counts.get(None, 0),
            classes=class_counts,
        )
    return train_df


def encode_bp_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the blood pressure level with each unknown-category fallback used by the jobs."""
    patients = read_table(spark, tables_dir, "patients")
    mode_code = most_frequent(patients, encode_pressure_level(ENCODED_LEVEL))
    return patients.select(
        KEY,
        encode_pressure_level(ENCODED_LEVEL).alias("code_or_null"),
        encode_pressure_level(ENCODED_LEVEL, -1).alias("code_or_minus_one"),
        encode_pressure_level(ENCODED_LEVEL, 0).alias("code_or_zero"),
        encode_pressure_level(ENCODED_LEVEL, mode_code).alias("code_or_mode"),
        encode_pressure_level(ENCODED_LEVEL, 0, PRESSURE_LEVELS[:4]).alias(
            "code_four_levels"
        ),
    )


def impute_median_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute each measure's missing values with its exact median."""
    patients = read_table(spark, tables_dir, "patients").select(KEY, *MEASURES, LABEL)
    return impute_missing(patients, exact_medians(patients, MEASURES))


def impute_median_approx(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute each measure with its approximate median (bounded rank error) and save the medians."""
    patients = read_table(spark, tables_dir, "patients").select(KEY, *MEASURES, LABEL)
    medians = approximate_medians(patients, MEASURES)
    with Run(spark, output_dir) as run:
        run.write_json(MEDIANS_FILE, medians)
    return impute_missing(patients, medians)


def assemble_feature_vectors(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble an ordered feature array for each patient whose measures are all finite.

    The feature names are stored in the column metadata.
    """
    patients = read_table(spark, tables_dir, "patients")
    with Run(spark, output_dir) as run:
        n_rows, n_valid = patients.agg(
            count("*"), count_if(cohort.has_finite_measures())
        ).first()
        run.report(
            feature_names=cohort.get_feature_columns(patients),
            rows_dropped=n_rows - n_valid,
        )
    level_code = cohort.level_code(patients, cohort.UNKNOWN_CODE)
    encoded = cohort.filter_finite_measures(patients).withColumn(
        ENCODED_LEVEL, level_code
    )
    return encoded.select(
        KEY, assemble_features(cohort.get_feature_columns(patients)), LABEL
    )


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute z-scores of the measures using both sample and population standard deviation.

    Only patients whose measures are all finite are included.
    """
    patients = cohort.filter_finite_measures(read_table(spark, tables_dir, "patients"))
    moments = column_moments(patients, MEASURES)
    return patients.select(KEY, assemble_features(MEASURES)).select(
        KEY,
        Scaler.from_moments(moments, MEASURES, sample=True).apply().alias("z_sample"),
        Scaler.from_moments(moments, MEASURES).apply().alias("z_population"),
    )


def scale_new_requests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a scaler on the training records, then reload it and apply it to requests."""
    train_df = cohort.filter_trainable(read_table(spark, tables_dir, "patients"))
    with Run(spark, output_dir) as run:
        ModelFolder(spark, run.folder).save_scaler(Scaler.fit(train_df, MEASURES))
    scaler = ModelFolder(spark, run.folder).load_scaler()
    requests = filter_valid_requests(
        parse_distinct_requests(read_table(spark, tables_dir, "score_requests"))
    )
    aligned = requests.withColumn(
        "features", align_features(requests, scaler.feature_names)
    )
    return aligned.select("request_id", scaler.apply().alias("scaled"))
