"""Predict power from wind speed using the manufacturer's power curve, calibrated on fleet data."""

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.numeric import all_finite, is_finite
from rotorlake.plans.power import CURVE, WIND_BIN_WIDTH
from rotorlake.sources.tables import read_table
from rotorlake.workspace import Workspace

POWER_PREDICTION_TABLE = "turbine_power_prediction"

TRAINING_CUTOFF = datetime(2020, 7, 1, tzinfo=UTC)

# Bins cover 0 to 30 m/s; out-of-range speeds are clamped to the first or last bin.
_WIND_BINS = 60

# Offsets are shrunk towards zero; a bin with this many readings gets a weight of 0.5.
_SHRINKAGE_ROWS = 200


def _wind_bin() -> Column:
    raw_index = F.col("wind_speed") / WIND_BIN_WIDTH
    return F.floor(
        F.least(F.greatest(raw_index, F.lit(0)), F.lit(_WIND_BINS - 1))
    ).cast("int")


@dataclass(frozen=True)
class PowerModel:
    """The manufacturer's curve scaled by a least-squares `gain`, plus an offset per wind bin."""

    gain: float
    offsets: list[float]

    @classmethod
    def fit(cls, readings_df: DataFrame) -> Self:
        """Fit in one pass from per-bin aggregates. Empty input yields the manufacturer's curve."""
        power = F.col("power").cast("double")
        curve = F.col(CURVE).cast("double")
        bin_stats = (
            readings_df.filter(is_finite("power"))
            .groupBy(_wind_bin().alias("number"))
            .agg(
                F.count("*").alias("readings"),
                F.sum(power).alias("power"),
                F.sum(curve).alias("curve"),
                F.sum(power * curve).alias("products"),
                F.sum(curve * curve).alias("squares"),
            )
            .collect()
        )
        sum_squares = sum(row.squares for row in bin_stats)
        gain = (
            sum(row.products for row in bin_stats) / sum_squares if sum_squares else 1.0
        )
        offsets = [0.0] * _WIND_BINS
        for row in bin_stats:
            offsets[row.number] = (row.power - gain * row.curve) / (
                row.readings + _SHRINKAGE_ROWS
            )
        return cls(gain, offsets)

    def predict(self) -> Column:
        """Return the predicted power column. Wind speed and power curve values must be finite."""
        return self.gain * F.col(CURVE).cast("double") + F.get(
            F.lit(self.offsets), _wind_bin()
        )


def publish_power_prediction(
    workspace: Workspace, power_df: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Fit on readings before `cutoff`, score the rest and overwrite the predictions table."""
    readings_df = power_df.filter(all_finite(["wind_speed", CURVE]))
    model = PowerModel.fit(readings_df.filter(F.col("ts") < cutoff))
    predictions_df = readings_df.filter(F.col("ts") >= cutoff).select(
        "turbine_id",
        "ts",
        "wind_speed",
        CURVE,
        "power",
        model.predict().alias("predicted_power"),
    )
    return workspace.overwrite(POWER_PREDICTION_TABLE, predictions_df)


def power_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict power for readings from July 2020 onwards, using a model fitted on earlier data."""
    power_df = read_table(spark, data_dir, "power_readings")
    return publish_power_prediction(Workspace.scratch(spark), power_df)
