"""The fleet dashboard's panels, and the job that publishes them together."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.compass import (
    COMPASS_POINTS,
    compass_point,
    dashboard_direction,
)
from rotorlake.functions.times import utc_day
from rotorlake.operators.rollup import Rollup
from rotorlake.plans.layers import GOLD_SQL, read_silver, read_status, with_gold_copies
from rotorlake.schemas import DAMAGED, FORECAST_DAMAGED, HEALTHY
from rotorlake.session import run_in_parallel
from rotorlake.sources import catalog, files
from rotorlake.sources.tables import read_table
from rotorlake.workspace import Workspace

DASHBOARD_FOLDER = "dashboard"

# Static values that the dashboard shows alongside the computed metrics.
MAX_POTENTIAL = 4130
FLEET_METRICS = {
    "instant_energy": 387,
    "instant_energy_per_turbine": 387 / 501,
    "efficiency_impact": 3.2,
    "total": 502,
}

# Each panel's label column (or None) and primary metric column.
PANEL_HEADLINE_COLUMNS = {
    "daily_speed": ("reading_day", "avg_speed"),
    "power_daily": ("reading_day", "power"),
    "wind_rose": ("direction", "power_sum"),
    "fleet_status": ("status", "turbines"),
    "forecast_accuracy": (None, "accuracy"),
}


def speed_per_turbine(silver: DataFrame, status: DataFrame) -> DataFrame:
    """Aggregate silver speeds by turbine and UTC day, adding the gold join fan-out as `copies`."""
    per_turbine = silver.groupBy("id", utc_day("ts").alias("reading_day")).agg(
        F.count("*").alias("readings"),
        F.count("speed").alias("speeds"),
        F.sum("speed").alias("speed_sum"),
    )
    return with_gold_copies(per_turbine, status)


def daily_speed_rollup() -> Rollup:
    """Build the rollup of `speed_per_turbine` rows into daily gold `readings` and `avg_speed`."""
    sum_columns = ("readings", "speeds", "speed_sum")
    return Rollup(
        ["reading_day"],
        parts={name: (F.sum, F.col(name) * F.col("copies")) for name in sum_columns},
        derived={"avg_speed": F.try_divide("speed_sum", "speeds")},
    )


def speed_per_day(readings: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Compute the mean rotor speed per UTC day from gold, or equivalently from silver and `status`.

    Silver is pre-aggregated by turbine and day, then weighted by the number of status rows. This
    avoids shuffling or fanning out individual readings.
    """
    if status is None:
        by_day = readings.groupBy(utc_day("ts").alias("reading_day"))
        return by_day.agg(F.avg("speed").alias("avg_speed"))
    by_day = daily_speed_rollup().summarise(speed_per_turbine(readings, status))
    return by_day.select("reading_day", "avg_speed")


def turbines_per_status(
    readings: DataFrame, status: DataFrame | None = None
) -> DataFrame:
    """Return exact distinct turbine counts per status, from gold or from silver and `status`."""
    if status is None:
        statuses = readings.select("id", "status").distinct()
    else:
        turbines = readings.select("id").distinct()
        statuses = turbines.join(status.select("id", "status").distinct(), "id", "left")
    metrics = {name: F.lit(value) for name, value in FLEET_METRICS.items()}
    return (
        statuses.groupBy("status")
        .agg(F.count("*").alias("turbines"))
        .withColumns(metrics)
    )


def compute_forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Return the percentage of forecasts matching the status. A null forecast counts as healthy."""
    predicted = F.when(F.col("status_forecast") == FORECAST_DAMAGED, DAMAGED).otherwise(
        HEALTHY
    )
    correct_count = F.count_if(F.col("status") == predicted)
    return forecasts.agg(
        F.try_divide(correct_count * 100.0, F.count("*")).alias("accuracy")
    )


def power_per_time(power: DataFrame) -> DataFrame:
    """Sum fleet power per timestamp and add the UTC day."""
    totals = power.groupBy("ts").agg(F.sum("power").alias("power"))
    day = utc_day("ts").alias("reading_day")
    return totals.select(
        "ts", day, "power", F.lit(MAX_POTENTIAL).alias("max_potential")
    )


def power_per_day(power: DataFrame) -> DataFrame:
    """Sum fleet power per UTC day."""
    return (
        power.groupBy(utc_day("ts").alias("reading_day"))
        .agg(F.sum("power").alias("power"), F.count("*").alias("readings"))
        .withColumn("max_potential", F.lit(MAX_POTENTIAL))
    )


def wind_per_direction(power: DataFrame, direction: Column) -> DataFrame:
    """Aggregate reading count, power and wind speed by direction."""
    return power.groupBy(direction.alias("direction")).agg(
        F.count("*").alias("readings"),
        F.sum("power").alias("power_sum"),
        F.sum("wind_speed").alias("wind_speed_sum"),
        F.avg("wind_speed").alias("wind_speed_avg"),
    )


def build_dashboard_wind_rose(power: DataFrame) -> DataFrame:
    """Build the wind rose using the dashboard's sector boundaries."""
    return wind_per_direction(power, dashboard_direction(F.col("wind_direction"))).drop(
        "readings"
    )


def build_panels(
    readings: DataFrame,
    power: DataFrame,
    forecasts: DataFrame,
    status: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build all five panels. `readings` is the gold table, or silver if `status` is given."""
    return {
        "daily_speed": speed_per_day(readings, status),
        "power_daily": power_per_day(power),
        "wind_rose": build_dashboard_wind_rose(power),
        "fleet_status": turbines_per_status(readings, status),
        "forecast_accuracy": compute_forecast_accuracy(forecasts),
    }


def publish_panels(
    workspace: Workspace, panels: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the published panels and read them back from their `panel_<name>` tables.

    Panels are computed in parallel. If any of them fails, all the previous panels stay published.
    """

    def write_panels(folder: str) -> None:
        def write_panel(name: str) -> None:
            panels[name].write.parquet(f"{folder}/{name}")

        run_in_parallel(workspace.spark, write_panel, panels)

    workspace.output(DASHBOARD_FOLDER).overwrite(write_panels)
    return register_panel_tables(workspace)


def register_panel_tables(workspace: Workspace) -> dict[str, DataFrame]:
    """Point the `panel_<name>` tables at the last complete refresh and return its panels."""
    spark = workspace.spark
    folder = workspace.output(DASHBOARD_FOLDER).current()

    def register_panel(name: str) -> tuple[str, DataFrame]:
        table, path = f"panel_{name}", f"{folder}/{name}"
        catalog.set_table_location(
            spark, workspace.name(table), path, spark.read.parquet(path).schema
        )
        return name, workspace.read(table)

    names = files.glob_names(spark, f"{folder}/*") if folder else []
    return dict(run_in_parallel(spark, register_panel, names))


def build_headlines(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union all panel rows into one DataFrame with columns `panel`, `item` and `amount`."""

    def select_headline(name: str) -> DataFrame:
        label_column, metric_column = PANEL_HEADLINE_COLUMNS[name]
        item = F.col(label_column).cast("string") if label_column else F.lit("all")
        amount = F.col(metric_column).cast("double")
        return panels[name].select(
            F.lit(name).alias("panel"), item.alias("item"), amount.alias("amount")
        )

    return reduce(DataFrame.unionByName, map(select_headline, panels))


def daily_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's mean rotor speed per UTC day over all gold rows.

    Each reading is weighted by its turbine's number of status rows. Null timestamps are grouped
    under a null day, and a NaN speed makes that day's mean NaN.
    """
    return speed_per_day(read_silver(spark, data_dir), read_status(spark, data_dir))


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting turbines per raw status value and add the dashboard's static metrics.

    A turbine with several statuses is counted under each; one with no status is counted under null.
    """
    return turbines_per_status(
        read_silver(spark, data_dir), read_status(spark, data_dir)
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all logged forecasts that were correct.

    Only '1.0' predicts damaged; any other value predicts healthy. A null or misspelt status counts
    as incorrect. By contrast, `class_metrics` excludes invalid records.
    """
    return compute_forecast_accuracy(read_table(spark, data_dir, "status_forecasts"))


def power_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fleet power per timestamp and add the constant `max_potential`.

    Returns one row per distinct timestamp; use `power_daily` for one row per day.
    """
    return power_per_time(read_table(spark, data_dir, "power_readings"))


def power_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fleet power per UTC day and add the constant `max_potential`.

    Negative values and null turbine IDs are included. Null timestamps are grouped under a null day.
    """
    return power_per_day(read_table(spark, data_dir, "power_readings"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate power and wind by the dashboard's direction sectors, which label north as south."""
    return build_dashboard_wind_rose(read_table(spark, data_dir, "power_readings"))


def wind_rose_16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate power and wind over 16 equal sectors. Invalid bearings get a null direction."""
    power = read_table(spark, data_dir, "power_readings")
    return wind_per_direction(power, compass_point(F.col("wind_direction")))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and publish all five panels, and return their headline metrics."""
    panels = build_panels(
        read_silver(spark, data_dir),
        read_table(spark, data_dir, "power_readings"),
        read_table(spark, data_dir, "status_forecasts"),
        read_status(spark, data_dir),
    )
    return build_headlines(publish_panels(Workspace.scratch(spark), panels))


# Equivalent DuckDB queries, used by the tests to verify the job outputs.

DAILY_SPEED_SQL = f"""
SELECT timezone('UTC', ts)::DATE AS reading_day, avg(speed) AS avg_speed
FROM ({GOLD_SQL}) GROUP BY ALL
"""

FLEET_STATUS_SQL = f"""
SELECT status, count(DISTINCT id) AS turbines, 387 AS instant_energy,
       387 / 501 AS instant_energy_per_turbine, 3.2::DOUBLE AS efficiency_impact, 502 AS total
FROM ({GOLD_SQL}) GROUP BY status
"""

FORECAST_ACCURACY_SQL = """
SELECT 100e0 * count(*) FILTER (status = if(status_forecast = '1.0', 'damaged', 'healthy'))
       / nullif(count(*), 0) AS accuracy
FROM status_forecasts
"""

POWER_BY_TIMESTAMP_SQL = """
SELECT ts, timezone('UTC', ts)::DATE AS reading_day, sum(power) AS power, 4130 AS max_potential
FROM power_readings GROUP BY ts
"""

POWER_DAILY_SQL = """
SELECT timezone('UTC', ts)::DATE AS reading_day, sum(power) AS power, count(*) AS readings,
       4130 AS max_potential
FROM power_readings GROUP BY reading_day
"""

# Dashboard sectors are the compass sectors rounded inward to whole degrees, with north omitted.
_DASHBOARD_CASES_SQL = " ".join(
    f"WHEN wind_direction >= ceil({22.5 * index - 11.25}) "
    f"AND wind_direction < floor({22.5 * index + 11.25}) THEN '{point}'"
    for index, point in enumerate(COMPASS_POINTS[1:], start=1)
)

WIND_ROSE_SQL = f"""
SELECT CASE {_DASHBOARD_CASES_SQL} ELSE 'S' END AS direction, sum(power) AS power_sum,
       sum(wind_speed) AS wind_speed_sum, avg(wind_speed) AS wind_speed_avg
FROM power_readings GROUP BY direction
"""

_COMPASS_CASES_SQL = " ".join(
    f"WHEN wind_direction < {11.25 + 22.5 * index} THEN '{point}'"
    for index, point in enumerate(COMPASS_POINTS)
)

WIND_ROSE_16_SQL = f"""
SELECT CASE WHEN wind_direction < 0 OR isnan(wind_direction) THEN NULL {_COMPASS_CASES_SQL}
            WHEN wind_direction <= 360 THEN 'N' END AS direction,
       count(*) AS readings, sum(power) AS power_sum, sum(wind_speed) AS wind_speed_sum,
       avg(wind_speed) AS wind_speed_avg
FROM power_readings GROUP BY direction
"""

DASHBOARD_HEADLINES_SQL = f"""
SELECT 'daily_speed' AS panel, reading_day::VARCHAR AS item, avg_speed AS amount
FROM ({DAILY_SPEED_SQL})
UNION ALL SELECT 'power_daily', reading_day::VARCHAR, power FROM ({POWER_DAILY_SQL})
UNION ALL SELECT 'wind_rose', direction, power_sum FROM ({WIND_ROSE_SQL})
UNION ALL SELECT 'fleet_status', status, turbines FROM ({FLEET_STATUS_SQL})
UNION ALL SELECT 'forecast_accuracy', 'all', accuracy FROM ({FORECAST_ACCURACY_SQL})
"""
