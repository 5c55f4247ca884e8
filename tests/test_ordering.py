import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import desc

from riskloom.operators.ordering import (
    RANGE_PARTITION_COL,
    with_row_number,
    with_range_partition_id,
    with_running_totals,
)
from riskloom.operators.summaries import exact_percentiles, value_counts

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    groups = ["hot"] * 600 + [None] * 300 + [f"small{n % 40}" for n in range(100)]
    return [
        (group, rng.random(), rng.randrange(5)) for group in rng.sample(groups, 1_000)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return spark.createDataFrame(skewed_rows, "team string, at double, amount int")


def test_range_partitions_are_balanced_despite_hot_key(skewed):
    sizes = (
        with_range_partition_id(skewed, ["at"], ["team"])
        .groupBy(RANGE_PARTITION_COL)
        .count()
        .collect()
    )
    assert len(sizes) == 8
    assert max(size for _, size in sizes) < 200


def test_running_totals_span_partitions_including_null_group(skewed, skewed_rows):
    expected = {}
    sorted_rows = sorted(skewed_rows, key=lambda row: (str(row[0]), -row[1]))
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        _, sort_keys, amounts = zip(*group_rows)
        expected |= {
            at: (n, sum(amounts)) for at, n in zip(sort_keys, accumulate(amounts))
        }
    totals = with_running_totals(skewed, [desc("at")], ["amount"], ["team"]).collect()
    assert {
        row.at: (row.running_amount, row.total_amount) for row in totals
    } == expected


def test_ungrouped_row_numbers_follow_global_sort_order(skewed, skewed_rows):
    rows = with_row_number(skewed, ["at"], "place", size_name="size").collect()
    assert [row.at for row in rows] == sorted(at for _, at, _ in skewed_rows)
    assert [(row.place, row.size) for row in rows] == [
        (n + 1, 1_000) for n in range(1_000)
    ]


@pytest.mark.parametrize("n_rows", [1, 2, 101, 5_003])
def test_exact_percentiles_match_numpy(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    columns = {
        "smooth": rng.normal(size=n_rows),
        "tied": rng.poisson(0.7, n_rows) * 1.0,
    }
    df = spark.createDataFrame(np.column_stack(list(columns.values())), list(columns))
    percentiles = exact_percentiles(value_counts(df, list(columns)))
    for name, values in columns.items():
        assert percentiles[name].n == n_rows
        assert percentiles[name].at == pytest.approx(np.percentile(values, range(101)))
