"""Handle binary class imbalance with class weights or synthetic oversampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod

from riskloom.functions.draws import draw, uniform
from riskloom.operators.layout import join_lookup, with_join_hint
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.ordering import with_row_number
from riskloom.operators.small import create_local_df
from riskloom.schemas import KEY, LABEL, SEED
from riskloom.session import checkpoint_df

ROWS_PER_TASK = 250_000
# This slack gives about 99% recall in the approximate nearest neighbour search.
SEARCH_SLACK = 1.5

SYNTHETIC_ROW_SCHEMA = (
    f"synthetic_id bigint, base_id bigint, neighbour_id bigint, gap double, {LABEL} int, "
    "features array<double>"
)

ClassCounts = Mapping[int, int]


def class_weights(counts: ClassCounts) -> dict[int, float]:
    """Return weights that give every class the same total weight and preserve the overall total."""
    return {
        label: sum(counts.values()) / (len(counts) * n) for label, n in counts.items()
    }


def positive_weight(counts: ClassCounts) -> float:
    """Return the positive class weight that balances the negatives, or 1 if a class is absent."""
    return counts[0] / counts[1] if counts.get(0) and counts.get(1) else 1.0


def minority_class(counts: ClassCounts) -> int:
    """Return the less frequent label (0 or 1), or 1 on a tie."""
    return 0 if counts.get(0, 0) < counts.get(1, 0) else 1


def generate_smote_rows(
    df: DataFrame,
    counts: ClassCounts,
    coordinates: Column,
    k: int = 5,
    slack: float = SEARCH_SLACK,
    seed: int = SEED,
) -> DataFrame:
    """Generate enough synthetic minority rows to balance the classes (SMOTE; Chawla et al., 2002).

    Each row is interpolated at a random fraction ``gap`` between a random base row and one of its
    ``k`` nearest minority neighbours. ``df`` must contain the key, the label and ``features``.
    ``counts`` is its row count per class, and ``coordinates`` is the array column used to measure
    distance. The result is empty if the minority class has fewer than two rows. The neighbour
    search runs only for the sampled base rows, and is exact if ``slack`` is 1.
    """
    spark = df.sparkSession
    minority_label = minority_class(counts)
    n_minority = counts.get(minority_label, 0)
    n_synthetic = counts.get(1 - minority_label, 0) - n_minority
    if n_minority < 2 or n_synthetic == 0:
        return create_local_df(spark, [], SYNTHETIC_ROW_SCHEMA)

    minority_df = df.filter(col(LABEL) == minority_label).select(
        KEY, "features", coordinates.alias("point")
    )
    minority_df = with_row_number(minority_df, [KEY], "base_no")

    def random_index(salt: str, n_choices: int) -> Column:
        return pmod(draw("synthetic_id", salt, seed), lit(n_choices)) + 1

    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_synthetic // ROWS_PER_TASK
    )
    ids_df = spark.range(1, n_synthetic + 1, numPartitions=n_partitions)
    samples_df = ids_df.toDF("synthetic_id").withColumns(
        {
            "base_no": random_index("base", n_minority),
            "neighbour_rank": random_index("neighbour", min(k, n_minority - 1)).cast(
                "int"
            ),
        }
    )
    queries_df = samples_df.select("base_no", lit(True).alias("seeks")).distinct()
    points_df = minority_df.join(
        with_join_hint(queries_df, min(n_synthetic, n_minority)), "base_no", "left"
    )
    neighbours_df = nearest_neighbours(points_df.fillna({"seeks": False}), k, slack)

    bases_df = minority_df.select("base_no", KEY, col("features").alias("base"))
    with_base_df = join_lookup(samples_df, bases_df, ["base_no"], table_rows=n_minority)
    pairs_df = with_base_df.join(
        with_join_hint(neighbours_df, k * n_minority), [KEY, "neighbour_rank"]
    )
    # Heavily duplicated records share the same neighbours, which skews the join on neighbour_id.
    targets_df = minority_df.select(
        col(KEY).alias("neighbour_id"), col("features").alias("target")
    )
    segments_df = join_lookup(
        checkpoint_df(pairs_df), targets_df, ["neighbour_id"], table_rows=n_minority
    )
    return segments_df.withColumn("gap", uniform("synthetic_id", "gap", seed)).select(
        "synthetic_id",
        col(KEY).alias("base_id"),
        "neighbour_id",
        "gap",
        lit(minority_label).alias(LABEL),
        expr("zip_with(base, target, (x, y) -> x + gap * (y - x))").alias("features"),
    )


def union_synthetic_rows(real_df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Union the real rows with the synthetic rows, which are flagged and have a null key."""
    return real_df.withColumn("synthetic", lit(False)).unionByName(
        synthetic_df.select(LABEL, "features", lit(True).alias("synthetic")),
        allowMissingColumns=True,
    )
