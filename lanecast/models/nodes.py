"""Convert between MLlib GBT models and plain node lists using MLlib's persistence format."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import SparkSession

from lanecast.models.boosting import GBTModel
from lanecast.operators.reshaping import literal_table
from lanecast.sources import filesystem
from lanecast.workspace import scratch_folder


class Node(NamedTuple):
    """Node of a decision tree stored in preorder (node, left subtree, right subtree)."""

    value: float
    """What a leaf adds to the prediction, or for a classifier to the log-odds."""
    rows: int
    """The training rows that reached the node."""
    feature: int = -1
    threshold: float | None = None
    """Values up to this go left."""
    gain: float = -1.0
    left: int = -1
    right: int = -1

    @property
    def is_leaf(self) -> bool:
        return self.left < 0


_FROM_MLLIB_EXPRS = (
    *(
        "prediction",
        "rawCount",
        "split.featureIndex",
        "get(split.leftCategoriesOrThreshold, 0)",
    ),
    *("gain", "leftChild", "rightChild"),
)
_TO_MLLIB_EXPR = """named_struct(
    'id', int(id), 'prediction', value, 'impurity', 0d,
    'impurityStats', array(rows, rows * value, rows * value * value), 'rawCount', rows,
    'gain', gain, 'leftChild', int(left), 'rightChild', int(right),
    'split', named_struct(
        'featureIndex', int(feature),
        'leftCategoriesOrThreshold', array_compact(array(double(threshold))),
        'numCategories', -1)
) AS nodeData"""


def extract_nodes(spark: SparkSession, model: GBTModel) -> list[list[Node]]:
    """Return the nodes of each tree, with leaves ordered by their `leafCol` index."""
    with scratch_folder(spark, "trees") as tmp_dir:
        model.save(tmp_dir)
        df = spark.read.parquet(filesystem.join(tmp_dir, "data")).select(
            "treeID", "nodeData.*"
        )
        rows = sorted(df.selectExpr("treeID", "id", *_FROM_MLLIB_EXPRS).collect())
    weights = [weight / _get_tree_weight(type(model)) for weight in model.treeWeights]
    trees: list[list[Node]] = [[] for _ in weights]
    for tree_id, _, prediction, *node_fields in rows:
        trees[tree_id].append(Node(weights[tree_id] * prediction, *node_fields))
    return trees


def build_mllib_model(
    spark: SparkSession,
    model_cls: type[GBTModel],
    trees: Sequence[Sequence[Node]],
    num_features: int,
) -> GBTModel:
    """Build an MLlib model from node lists that can be scored and saved like a native one."""

    def build_metadata(cls: type, **sizes: int) -> str:
        name = f"{cls.__module__.replace('pyspark', 'org.apache.spark')}.{cls.__name__}"
        header = {
            "class": name,
            "uid": cls.__name__,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        params = {"paramMap": {}, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps(header | params | sizes)

    node_records = [
        {"tree": tree_id, "id": node_id, **node._asdict()}
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    nodes_df = spark.createDataFrame(pa.Table.from_pylist(node_records))
    tree_fields = {
        "metadata": build_metadata(DecisionTreeRegressionModel),
        "weights": _get_tree_weight(model_cls),
    }
    tree_records = [{"treeID": tree_id, **tree_fields} for tree_id in range(len(trees))]
    schema = "treeID int, metadata string, weights double"
    tables = {
        "data": nodes_df.selectExpr("int(tree) AS treeID", _TO_MLLIB_EXPR),
        "treesMetadata": literal_table(spark, tree_records, schema),
    }
    with scratch_folder(spark, "trees") as tmp_dir:
        for name, df in tables.items():
            df.coalesce(1).write.parquet(filesystem.join(tmp_dir, name))
        metadata = build_metadata(
            model_cls, numFeatures=num_features, numTrees=len(trees)
        )
        filesystem.write_text(
            spark, filesystem.join(tmp_dir, "metadata", "part-00000"), metadata
        )
        return model_cls.load(tmp_dir)


def _get_tree_weight(model_cls: type[GBTModel]) -> float:
    """Return MLlib's tree weight. Its classifier's trees sum to half the log-odds."""
    return 0.5 if model_cls is GBTClassificationModel else 1.0
