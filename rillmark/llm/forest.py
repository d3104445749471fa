"""A random forest trained with Spark ML and evaluated as a SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

# Matches a split or leaf in Spark's toDebugString output, which lists nodes depth-first.
_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<vote>\S+)"
)


@dataclass(frozen=True)
class Forest:
    """Decision trees as nested SQL conditionals over the fields of a struct ``{0}``, stored as text for easy persistence."""

    trees: tuple[str, ...]

    def vote_share(self, features_col: str) -> str:
        """Return SQL for the fraction of trees that predict the positive class for the struct ``features_col``."""
        return f"({' + '.join(tree.format(features_col) for tree in self.trees)}) / {len(self.trees)}"


def fit_forest(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    num_trees: int,
    max_depth: int,
    seed: int = 0,
) -> Forest:
    """Fit a random forest on numeric features and a boolean label. Both classes must be present."""
    feature_vector = array_to_vector(
        array(*[col(name).cast("double") for name in feature_cols])
    )
    training_df = df.select(
        feature_vector.alias("features"), col(label_col).cast("double").alias("label")
    )
    if training_df.select("label").distinct().count() < 2:
        raise ValueError("a forest needs examples of both kinds")
    model = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
    ).fit(training_df)
    nodes = _NODE_PATTERN.finditer(model.toDebugString)
    return Forest(tuple(_tree_to_sql(nodes, feature_cols) for _ in range(num_trees)))


def _tree_to_sql(nodes: Iterator[re.Match], feature_cols: Sequence[str]) -> str:
    node = next(nodes)
    if node["vote"]:
        return str(round(float(node["vote"])))
    condition = f"{{0}}.{feature_cols[int(node['feature'])]} <= {node['threshold']}D"
    return f"if({condition}, {_tree_to_sql(nodes, feature_cols)}, {_tree_to_sql(nodes, feature_cols)})"
