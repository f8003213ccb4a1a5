"""One regression tree (MLlib), and its structure as a table."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREE_SEED = 42
VECTOR = "tree_features"


def assemble_vector(df: DataFrame, features: list[str], output: str = VECTOR) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=output).transform(df)


def fit_tree(df: DataFrame, features: list[str], label: str, depth: int = 5, bins: int = 32, seed: int = TREE_SEED) -> DecisionTreeRegressionModel:
    """Variance-impurity tree of the given depth and bins, one row per leaf at least.

    Category indices are given scaled, as numbers, so more than `bins`
    categories never trip the categorical bin check.
    """
    tree = DecisionTreeRegressor(
        featuresCol=VECTOR,
        labelCol=label,
        predictionCol="prediction",
        maxDepth=depth,
        maxBins=bins,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        impurity="variance",
        seed=seed,
    )
    return tree.fit(assemble_vector(df, features))


def predict_tree(model: DecisionTreeRegressionModel, df: DataFrame, features: list[str], output: str) -> DataFrame:
    scored = model.transform(assemble_vector(df, features))
    return scored.withColumnRenamed("prediction", output).drop(VECTOR)


def tree_nodes(model: DecisionTreeRegressionModel, features: list[str]) -> list[tuple]:
    """The tree's nodes in pre-order: (node_id, depth, is_leaf, feature, threshold, prediction).

    Read from the model's own debug description, which lists every split
    with its feature index and threshold; a tree of depth d has at most
    2^(d+1) - 1 nodes, so this stays small.
    """
    lines = [ln.strip() for ln in model.toDebugString.splitlines()[1:] if ln.strip()]
    nodes: list[tuple] = []
    counter = [0]

    def walk(i: int, depth: int) -> int:
        line = lines[i]
        node_id = counter[0]
        counter[0] += 1
        if line.startswith("Predict:"):
            nodes.append((node_id, depth, True, None, None, float(line.split(":", 1)[1])))
            return i + 1
        # "If (feature 2 <= 0.35)"
        body = line[line.index("(") + 1 : line.rindex(")")]
        parts = body.split()
        feature = features[int(parts[1])]
        threshold = float(parts[3])
        nodes.append((node_id, depth, False, feature, threshold, None))
        j = walk(i + 1, depth + 1)
        # lines[j] is the matching "Else (...)"
        return walk(j + 1, depth + 1)

    if lines:
        walk(0, 0)
    return nodes


def tree_prediction(model: DecisionTreeRegressionModel, features: list[str]) -> Column:
    """The tree as an expression over its features, which needs no vector and no model object."""
    nodes = iter(tree_nodes(model, features))

    def branch() -> Column:
        _, _, is_leaf, feature, threshold, prediction = next(nodes)
        if is_leaf:
            return F.lit(prediction)
        left, right = branch(), branch()
        return F.when(F.col(feature) <= threshold, left).otherwise(right)

    return branch()
