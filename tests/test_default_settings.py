"""Check model quality on the sample tables using each job's full default parameter grid.

The jobs take minutes, so they run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from riskloom.cli import get_all_jobs
from riskloom.plans.scoring import parse_requests

MODEL_FAMILIES = [
    "logistic_regression",
    "random_forest",
    "gradient_boosting",
    "weighted_boosting",
]


@pytest.fixture(scope="module")
def results(spark, sample_tables, request):
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    job_names = {test.callspec.params["name"] for test in module_tests}
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(get_all_jobs()[name], spark, sample_tables)
            for name in sorted(job_names)
        }


@pytest.fixture
def result(results, name):
    return results[name].result().toPandas()


@pytest.mark.parametrize("name", ["recursive_feature_elimination"])
def test_rfe_selects_ten_features_including_main_risk_factors(result):
    selected = set(result[result.selected].feature_name)
    assert sorted(result.ranking) == [*[1] * 10, 2, 3, 4, 5]
    assert {"ap_hi", "age", "bmi"} <= selected and "alco" not in selected
