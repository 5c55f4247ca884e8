import math
from collections import Counter

import pytest

from riskloom.operators import splitting
from riskloom.plans import exploration
from tests.support import (
    assert_same_rows,
    with_read_counter,
    read_rows,
    collect_records,
)


def make_labelled_df(spark, class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    rows = [(3 * index - 20, label) for index, label in enumerate(labels)]
    return spark.createDataFrame([*rows, (-99, None)], "id bigint, label int")


CLASS_SIZES = [[], [1], [3, 3, 3], [9_001, 2_502, 7]]


@pytest.mark.parametrize("class_sizes", CLASS_SIZES)
def test_stratified_holdout_has_exact_size_and_preserves_class_proportions(
    spark, class_sizes
):
    rows = splitting.hold_out(make_labelled_df(spark, class_sizes), "label").collect()
    test_counts = Counter(row.label for row in rows if row.split == "test")
    assert len(rows) == sum(class_sizes)
    assert test_counts.total() == math.ceil(len(rows) / 5)
    for label, size in enumerate(class_sizes):
        assert abs(test_counts[label] - test_counts.total() * size / len(rows)) < 1


@pytest.mark.parametrize("class_sizes", CLASS_SIZES)
def test_shuffled_folds_are_balanced_per_class_and_overall(spark, class_sizes):
    rows = splitting.assign_shuffled_folds(
        make_labelled_df(spark, class_sizes), "label", 5
    ).collect()
    counts = Counter((row.label, row.fold) for row in rows)
    per_class = [
        [counts[label, fold] for fold in range(1, 6)]
        for label in range(len(class_sizes))
    ]
    assert list(map(sum, per_class)) == class_sizes
    for sizes in [*per_class, list(map(sum, zip(*per_class))) or [0]]:
        assert max(sizes) - min(sizes) <= 1


def test_fold_boundaries_are_independent_of_pass_count(spark, monkeypatch):
    df = make_labelled_df(spark, [700, 300])
    expected = sorted(splitting.assign_shuffled_folds(df, "label", 5).collect())
    monkeypatch.setattr(splitting, "_BITS_PER_PASS", 2)
    assert sorted(splitting.assign_shuffled_folds(df, "label", 5).collect()) == expected


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = make_labelled_df(spark, [700, 300])
    baseline = sorted(splitting.hold_out(df, "label").collect())
    assert sorted(splitting.hold_out(df.repartition(5), "label").collect()) == baseline
    assert sorted(splitting.hold_out(df, "label", seed=1).collect()) != baseline


def test_sampling_returns_about_one_percent_of_patients_unchanged(spark, sample_tables):
    patients = {
        patient["id"]: patient for patient in read_rows(sample_tables, "patients")
    }
    sample = collect_records(exploration.sample_patients(spark, sample_tables))
    assert (
        abs(len(sample) - len(patients) / 100)
        <= 4 * math.sqrt(0.0099 * len(patients)) + 1
    )
    assert_same_rows(
        sample, [patients[key] for key in {row["id"] for row in sample}], ["id"]
    )


def test_fold_boundary_search_scans_input_once(spark):
    df, n_read = with_read_counter(
        spark.range(20_000).selectExpr("id", "int(id % 2) AS label")
    )
    folds_df = splitting.assign_shuffled_folds(df, "label", 5)
    assert n_read.value == 20_000
    assert [row["count"] for row in folds_df.groupBy("fold").count().collect()] == [
        4_000
    ] * 5
