"""Evaluating a fitted MLlib random-forest regression inside pandas functions.

The recursive forecast feeds every prediction back as the next input, so each
symbol needs 30 dependent predictions.  Instead of 30 ``model.transform``
calls (each re-broadcasting the model and extending the plan), the fitted
trees are read once into flat node arrays, broadcast once, and evaluated
with numpy, vectorized over all symbols of an Arrow batch.

A tree is evaluated as MLlib does for continuous features: at a split node go
left when ``x[feature] <= threshold``; the forest prediction is the mean of
the tree predictions.  The node arrays are bounded by the model (trees x
nodes), not by the data.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

try:
    from pyspark import cloudpickle
except ImportError:
    cloudpickle = None

if cloudpickle is not None:
    # Shipped to the Python workers by value; executors need only numpy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def forest_arrays(spark: SparkSession, model: RandomForestRegressionModel, path: str) -> dict[str, np.ndarray]:
    """Flat node arrays of all trees: feature, threshold, left, right, value, and each tree's root offset.

    The model is saved with MLlib's writer to ``path`` and its node table read
    back, so the trees never pass through per-node gateway calls.
    """
    model.write().overwrite().save(path)
    nodes = (spark.read.parquet(f"{path}/data")
             .select("treeID", F.col("nodeData.id").alias("id"), F.col("nodeData.prediction").alias("value"),
                     F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
                     F.col("nodeData.split.featureIndex").alias("feature"),
                     F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"))
             .toPandas().sort_values(["treeID", "id"], kind="mergesort").reset_index(drop=True))
    sizes = nodes.groupby("treeID").size().sort_index().to_numpy()
    offsets = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    tree_offset = np.repeat(offsets, sizes)
    is_leaf = nodes["left"].to_numpy() < 0
    left = np.where(is_leaf, -1, nodes["left"].to_numpy() + tree_offset)
    right = np.where(is_leaf, -1, nodes["right"].to_numpy() + tree_offset)
    return {"feature": np.where(is_leaf, 0, nodes["feature"].to_numpy()).astype(np.int64),
            "threshold": nodes["threshold"].fillna(0.0).to_numpy(dtype="float64"),
            "left": left.astype(np.int64), "right": right.astype(np.int64),
            "value": nodes["value"].to_numpy(dtype="float64"),
            "roots": offsets.astype(np.int64)}


def predict_forest(arrays: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Mean tree prediction for each row of ``x`` (rows x features)."""
    feature, threshold = arrays["feature"], arrays["threshold"]
    left, right, value = arrays["left"], arrays["right"], arrays["value"]
    rows = np.arange(x.shape[0])
    total = np.zeros(x.shape[0])
    for root in arrays["roots"]:
        node = np.full(x.shape[0], root, dtype=np.int64)
        active = left[node] >= 0
        while active.any():
            n = node[active]
            go_left = x[rows[active], feature[n]] <= threshold[n]
            node[active] = np.where(go_left, left[n], right[n])
            active = left[node] >= 0
        total += value[node]
    return total / len(arrays["roots"])
