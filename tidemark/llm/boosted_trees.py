"""Gradient-boosted trees as plain column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit(rows: DataFrame, features: list[str], label: str, trees: int = 8, depth: int = 3, leaf: int = 1) -> GBTClassificationModel | None:
    """Boosted trees for a 0/1 label, with at least ``leaf`` rows to a leaf; none when the rows lack one of its values."""
    if rows.select(label).distinct().count() < 2:
        return None
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(rows).select("features", label)
    return GBTClassifier(labelCol=label, maxIter=trees, maxDepth=depth, maxBins=32, minInstancesPerNode=leaf, seed=5).fit(assembled)


def probability(model: GBTClassificationModel, features: list[Callable[[], Column]]) -> Column:
    """The model's probability of label 1, computed from one column per feature."""
    def value(node) -> Column:
        if node.numDescendants() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return (F.when(features[split.featureIndex()]() <= float(split.threshold()), value(node.leftChild()))
                .otherwise(value(node.rightChild())))

    margin = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights):
        margin = margin + float(weight) * value(tree._call_java("rootNode"))
    return 1 / (1 + F.exp(-2 * margin))
