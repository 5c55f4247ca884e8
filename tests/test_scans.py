import gc

import numpy as np
import pytest

from riskloom.models import scans


@pytest.mark.parametrize("fan_in", [2, 16])
def test_each_block_is_summed_once_regardless_of_merge_depth(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr(scans, "MERGE_FAN_IN", fan_in)
    blocks = spark.sparkContext.parallelize([1, 10, 100], 5)
    assert scans.sum_over_blocks(
        blocks, lambda block: np.array([block, 1])
    ).tolist() == [111, 3]


def test_scan_workers_freeze_gc_tracked_objects(spark):
    blocks = spark.sparkContext.parallelize(range(2), 2)
    assert scans.sum_over_blocks(
        blocks, lambda _: np.sign([gc.get_freeze_count()])
    ).tolist() == [2]
