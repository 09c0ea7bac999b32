"""Expose a health model as a SQL function.

Spark ML models cannot be called from SQL, so the trees are translated into nested IF
expressions. DataFrame jobs use `HealthModel.score` instead.
"""

from pyspark.sql import SparkSession

from rotorlake.learning.classifier import HealthModel
from rotorlake.schemas import CHANNELS, DAMAGED, FORECAST_DAMAGED, FORECAST_HEALTHY
from rotorlake.session import new_scratch_path

SQL_FUNCTION = "get_turbine_status"


def _tree_expressions(spark: SparkSession, model: HealthModel) -> list[str]:
    """Build a SQL expression per tree over feature array `x`, using Spark ML's saved node data."""
    model_path = new_scratch_path(spark)
    model.trees.write().session(spark).save(model_path)
    node_rows = (
        spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData").collect()
    )
    nodes = {(tree_id, node.id): node for tree_id, node in node_rows}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.prediction!r}D"
        condition = f"x[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"IF({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    return [node_to_sql(tree_id, 0) for tree_id in range(model.trees.getNumTrees)]


def register_sql_function(
    spark: SparkSession, model: HealthModel, name: str = SQL_FUNCTION
) -> None:
    """Register the model as the temporary SQL function `name(struct(an3, ..., an10))`.

    It returns '1.0' for damaged, '0.0' for healthy, or null if any channel is null or non-finite.
    """
    fields = ", ".join(f"{channel}: DOUBLE" for channel in CHANNELS)
    channels = [f"reading.{channel}" for channel in CHANNELS]
    finite_check = " AND ".join(
        f"abs({channel}) < double('inf')" for channel in channels
    )
    features = ", ".join(
        f"{c} * {scale!r}D" for c, scale in zip(channels, model.scale, strict=True)
    )
    weighted_trees = zip(
        model.trees.treeWeights, _tree_expressions(spark, model), strict=True
    )
    margin = " + ".join(
        f"{weight!r}D * {tree_expr}" for weight, tree_expr in weighted_trees
    )
    # The lambda forces interpreted evaluation, since deep trees are too large for codegen.
    is_label_1 = f"exists(array(array({features})), x -> {margin} > 0)"
    forecast_0, forecast_1 = (
        FORECAST_DAMAGED if s == DAMAGED else FORECAST_HEALTHY for s in model.statuses
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(reading STRUCT<{fields}>) RETURNS STRING "
        f"RETURN IF({finite_check}, IF({is_label_1}, '{forecast_1}', '{forecast_0}'), NULL)"
    )
