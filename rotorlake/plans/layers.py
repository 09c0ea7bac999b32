"""Silver and gold layer transformations shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.operators.as_of import join_rare_changes
from rotorlake.operators.lookup import join_lookup
from rotorlake.schemas import BRIEF_READING, GOLD, READING
from rotorlake.sources.tables import read_table
from rotorlake.sources.versioned import VersionedTable
from rotorlake.workspace import Workspace

BRONZE_TABLE = "turbine_bronze"
SILVER_TABLE = "turbine_silver"
GOLD_TABLE = "turbine_gold"


def to_silver(bronze: DataFrame) -> DataFrame:
    """Keep bronze rows with a turbine id and no rescued data, and drop the sparse torque column."""
    is_valid = F.isnotnull("id") & F.isnull("rescued_data")
    return bronze.filter(is_valid).select(*READING, "rescued_data", "landed_at")


def get_timestamped_silver(bronze: DataFrame) -> DataFrame:
    """Return the silver rows with a non-null event timestamp."""
    return to_silver(bronze).filter(F.isnotnull("ts"))


def to_gold(
    silver: DataFrame, status: DataFrame, columns: Sequence[str] = READING
) -> DataFrame:
    """Left join readings to status on `id`. Multiple status rows for a turbine cause fan-out."""
    return join_lookup(silver.select(*columns), status.select("id", "status"), ["id"])


def gold_table(workspace: Workspace) -> VersionedTable:
    """Get or create the workspace's gold table, partitioned by reading date."""
    return workspace.versioned(GOLD_TABLE).create(GOLD, day_column="ts")


def with_gold_copies(summaries: DataFrame, status: DataFrame) -> DataFrame:
    """Add `copies`, each turbine's fan-out factor in gold, without materializing the duplicates.

    `summaries` has one row per turbine or per turbine and day, so the join has no hot keys.
    """
    status_counts = status.groupBy("id").agg(F.count("*").alias("copies"))
    return summaries.join(status_counts, "id", "left").fillna({"copies": 1})


def is_known_status() -> Column:
    """Check that a status row has a non-null `id` and `status`."""
    return F.isnotnull("id") & F.isnotnull("status")


def latest_status(status: DataFrame) -> DataFrame:
    """Return the latest non-null `status` and its `landed_at` per `id`. Ties use the min status."""
    sort_key = F.struct(
        (-F.unix_micros("landed_at")).alias("age"), "status", "landed_at"
    )
    return (
        status.filter(is_known_status())
        .groupBy("id")
        .agg(F.min(sort_key).alias("latest"))
        .select("id", "latest.status", "latest.landed_at")
    )


def with_current_status(summaries: DataFrame, status: DataFrame) -> DataFrame:
    """Left join the latest `status` onto rows aggregated by turbine or by turbine and day."""
    return summaries.join(latest_status(status).select("id", "status"), "id", "left")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive silver from the bronze history."""
    return to_silver(read_table(spark, data_dir, "sensor_readings"))


def read_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full turbine status history."""
    return read_table(spark, data_dir, "turbine_status")


def read_gold(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = READING
) -> DataFrame:
    """Derive gold from the bronze history and the status rows."""
    return to_gold(read_silver(spark, data_dir), read_status(spark, data_dir), columns)


def gold_sensor_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the timestamp, main vibration channel, speed and status from gold."""
    return read_gold(spark, data_dir, BRIEF_READING).drop("id")


def gold_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold row count from per-turbine counts, without materializing gold."""
    reading_counts = (
        read_silver(spark, data_dir).groupBy("id").agg(F.count("*").alias("readings"))
    )
    total = F.coalesce(F.sum(F.col("readings") * F.col("copies")), F.lit(0))
    return with_gold_copies(reading_counts, read_status(spark, data_dir)).agg(
        total.alias("gold_rows")
    )


def label_as_of(silver: DataFrame, status: DataFrame) -> DataFrame:
    """Add the `status` as of each reading's timestamp and its arrival time, `status_landed_at`."""
    updates = status.groupBy("id", F.col("landed_at").alias("ts")).agg(
        F.min("status").alias("status")
    )
    labelled = join_rare_changes(
        silver, updates, value="status", value_ts="status_landed_at"
    )
    return labelled.select(*silver.columns, "status", "status_landed_at")


def gold_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label readings with their point-in-time status, avoiding label leakage and join fan-out.

    Each reading gets the latest status that landed at or before its timestamp; ties use the min
    status. This makes the labels suitable for training and backtesting.
    """
    readings = read_silver(spark, data_dir).select(*BRIEF_READING)
    return label_as_of(readings, read_status(spark, data_dir))


# DuckDB reference queries that the tests compare job output against.

READING_COLUMNS_SQL = ", ".join(READING)

SILVER_SQL = f"""
SELECT {READING_COLUMNS_SQL}, rescued_data, landed_at
FROM sensor_readings WHERE id IS NOT NULL AND rescued_data IS NULL
"""

TIMESTAMPED_SILVER_SQL = f"{SILVER_SQL} AND ts IS NOT NULL"

GOLD_SQL = f"""
SELECT {READING_COLUMNS_SQL}, status FROM ({SILVER_SQL}) LEFT JOIN turbine_status USING (id)
"""

LATEST_STATUS_SQL = """
SELECT id, status, landed_at FROM turbine_status WHERE id IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, status) = 1
"""

GOLD_SENSOR_VIEW_SQL = f"SELECT ts, an3, speed, status FROM ({GOLD_SQL})"

GOLD_COUNT_SQL = f"SELECT count(*) AS gold_rows FROM ({GOLD_SQL})"

GOLD_STATUS_AS_OF_SQL = f"""
SELECT r.id, r.ts, r.an3, r.speed, s.status, s.landed_at AS status_landed_at
FROM (SELECT *, row_number() OVER () AS reading_no FROM ({SILVER_SQL})) r
LEFT JOIN turbine_status s ON s.id = r.id AND s.status IS NOT NULL AND s.landed_at <= r.ts
QUALIFY row_number() OVER (PARTITION BY reading_no ORDER BY s.landed_at DESC, s.status) = 1
"""
