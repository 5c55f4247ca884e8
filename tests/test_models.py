import json
import math

import numpy as np
import pytest
from riskloom.models.classifiers import Logistic
from riskloom.models.store import ModelFolder
from riskloom.operators.scaling import Scaler
from riskloom.plans.registry import model_info_report
from tests.support import read_json

N_FEATURES = 4
BOOSTING_PARAMS = {"n_rounds": 20, "learning_rate": 0.3, "max_depth": 3}


@pytest.fixture(scope="module")
def sample():
    """Return features (two interacting, one categorical, one constant), labels and fold IDs."""
    rng = np.random.default_rng(11)
    x = np.column_stack(
        [rng.normal(size=(3_000, 2)), rng.integers(0, 3, 3_000), np.ones(3_000)]
    )
    labels = rng.logistic(size=3_000) < 2 * x[:, 0] * x[:, 1] + x[:, 0] + x[:, 2] - 2
    return x, labels.astype(int), np.arange(3_000) % 3 + 1


def get_leaf_indices(model, tree_id, x):
    nodes = np.zeros(len(x), int)
    thresholds = np.array(model.thresholds[tree_id])
    while nodes[0] < len(thresholds):
        values = x[np.arange(len(x)), np.array(model.split_features[tree_id])[nodes]]
        nodes = 2 * nodes + 1 + (values > thresholds[nodes])
    return nodes - len(thresholds)


def test_load_rejects_model_with_mismatched_features(spark, tmp_path):
    folder = ModelFolder(spark, str(tmp_path))
    folder.save(
        {"wide": Logistic([1.0, 2.0, 3.0], 0.0), "fitting": Logistic([1.0, 2.0], 0.0)}
    )
    folder.save_scaler(Scaler.identity(["age", "bmi"]))
    with pytest.raises(ValueError, match="takes 3 features"):
        folder.load("wide")

    swapped_dir = tmp_path / "swapped"
    swapped_dir.mkdir()
    for json_path in tmp_path.glob("*.json"):
        (swapped_dir / json_path.name).write_text(json_path.read_text())
    (swapped_dir / "feature_names.json").write_text(json.dumps(["bmi", "age"]))
    with pytest.raises(ValueError, match="feature names"):
        ModelFolder(spark, str(swapped_dir)).load("fitting")
