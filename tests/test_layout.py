import pytest
from pyspark.sql.functions import col, spark_partition_id

from riskloom.operators import layout
from riskloom.operators.small import collect_bounded, materialise_locally


@pytest.fixture
def visits(spark):
    owner_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 500 END AS owner"
    return spark.range(6_000).selectExpr("id", owner_expr)


@pytest.fixture
def owners(spark):
    return spark.range(300).selectExpr("id AS owner", "concat('name', id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, visits, owners, how):
    salted_df = layout.join_lookup(visits, owners, ["owner"], how, hot_key_rows=200)
    expected_df = visits.join(owners, "owner", how)
    assert salted_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_salted_join_distributes_hot_key_across_partitions(as_if_large, visits, owners):
    joined_df = layout.join_lookup(visits, owners, ["owner"], hot_key_rows=200)
    hot_key_df = joined_df.select("owner", spark_partition_id().alias("task")).filter(
        "owner = 7"
    )
    assert max(n for _, n in hot_key_df.groupBy("task").count().collect()) < 1_000


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(100_000, numPartitions=1)
    large_df = spark.range(10**9, numPartitions=1)
    assert layout.spread(small_df, "id").rdd.getNumPartitions() > 1
    assert layout.spread(large_df, "id") is large_df


def test_filter_without_pushdown_drops_false_and_null(visits):
    filtered_df = layout.filter_without_pushdown(visits, col("owner") != 7)
    assert filtered_df.collect() == visits.filter("owner != 7").collect()


def test_collect_bounded_raises_instead_of_truncating(visits):
    with pytest.raises(ValueError, match="at most 100 rows"):
        collect_bounded(visits, 100)
    assert materialise_locally(visits).collect() == visits.collect()
