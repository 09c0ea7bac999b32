"""Score readings with the production health model as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.numeric import all_finite
from rotorlake.learning.classifier import HealthModel
from rotorlake.learning.features import read_usable
from rotorlake.learning.lifecycle import deploy
from rotorlake.learning.registry import ModelStore
from rotorlake.operators.lookup import join_lookup, with_size_stats
from rotorlake.plans.layers import read_status, to_silver
from rotorlake.schemas import CHANNELS
from rotorlake.sources.tables import stream_table
from rotorlake.streaming.sinks import append_to_versioned, empty_batch
from rotorlake.workspace import Workspace

FORECASTS_TABLE = "turbine_health_forecasts"


def get_unambiguous_status(status: DataFrame) -> DataFrame:
    """Return the `status` for each `id`, or null if its status values conflict or include null."""
    is_unambiguous = (F.count("status") == F.count("*")) & (
        F.min("status") == F.max("status")
    )
    return status.groupBy("id").agg(
        F.when(is_unambiguous, F.min("status")).alias("status")
    )


def score_stream(
    workspace: Workspace, bronze: DataFrame, status: DataFrame
) -> DataFrame:
    """Append a forecast for each new silver reading with eight finite channels.

    Each run loads the model that is in production when it starts. Returns all stored forecasts.
    """
    model = HealthModel(ModelStore(workspace).load())
    readings = (
        to_silver(bronze).filter(all_finite(CHANNELS)).select("id", "ts", *CHANNELS)
    )
    status_lookup = with_size_stats(get_unambiguous_status(status))

    def score_batch(batch_df: DataFrame) -> DataFrame:
        forecasts = model.score(batch_df).select(
            "id", "ts", "an3", "status_forecast", "forecast_label"
        )
        return join_lookup(forecasts, status_lookup, ["id"])

    table = workspace.versioned(FORECASTS_TABLE).create(
        score_batch(empty_batch(readings)).schema, "ts"
    )
    append_to_versioned(workspace, FORECASTS_TABLE, readings, table, score_batch)
    return table.read()


def stream_health_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a model, score the bronze stream and return forecasts with the recorded status."""
    workspace = Workspace.scratch(spark)
    deploy(ModelStore(workspace), read_usable(spark, data_dir))
    bronze = stream_table(spark, data_dir, "sensor_readings")
    forecasts = score_stream(workspace, bronze, read_status(spark, data_dir))
    return forecasts.select("id", "ts", "an3", "status", "forecast_label")
