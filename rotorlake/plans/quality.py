"""Data quality profiles and audits of layer contents, dropped rows and join fan-out."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.numeric import finite_or_null
from rotorlake.functions.times import DAY, shift_timestamp, utc_day
from rotorlake.plans.layers import SILVER_SQL, read_silver, read_status
from rotorlake.schemas import MEASURES, RAW_MEASURES
from rotorlake.sources.tables import read_table

# A longer delay is treated as a bad event timestamp rather than late-arriving data.
MAX_ARRIVAL_DELAY = 30 * DAY

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# KLL sketches of this size have a rank error of 0.02% at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384

# HyperLogLog sketches with 2^15 registers have a standard error of 0.6%.
SKETCH_BITS = 15


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, non-finite and finite counts and statistics per bronze measure, in one scan."""

    def profile_column(name: str) -> Column:
        value = finite_or_null(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("null_rows"),
            (F.count(name) - F.count(value)).alias("non_finite_rows"),
            F.count(value).alias("finite_rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev(value).alias("stddev_value"),
        )

    bronze = read_table(spark, data_dir, "sensor_readings")
    profiles = bronze.agg(F.array(*map(profile_column, RAW_MEASURES)).alias("profiles"))
    return profiles.select(F.inline("profiles"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across bronze, silver and gold for each arrival day.

    Bronze equals silver plus rescued rows plus rows with a null id. Gold equals silver plus
    `extra_rows`, the join fan-out from turbines with multiple status rows.
    """
    per_turbine = (
        read_table(spark, data_dir, "sensor_readings")
        .groupBy("id", utc_day("landed_at").alias("landed_day"))
        .agg(F.count("*").alias("rows"), F.count("rescued_data").alias("rescued"))
    )
    status_counts = (
        read_status(spark, data_dir).groupBy("id").agg(F.count("*").alias("matches"))
    )

    def count_clean_rows(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(
            F.when(condition, (F.col("rows") - F.col("rescued")) * weight).otherwise(0)
        )

    return (
        per_turbine.join(status_counts, "id", "left")
        .groupBy("landed_day")
        .agg(
            F.sum("rows").alias("bronze_rows"),
            F.sum("rescued").alias("rescued_rows"),
            count_clean_rows(F.isnull("id")).alias("no_id_rows"),
            count_clean_rows(F.isnotnull("id")).alias("silver_rows"),
            count_clean_rows(F.isnotnull("id") & F.isnull("matches")).alias(
                "unmatched_rows"
            ),
            count_clean_rows(F.isnotnull("matches"), F.col("matches") - 1).alias(
                "extra_rows"
            ),
        )
        .withColumn("gold_rows", F.col("silver_rows") + F.col("extra_rows"))
    )


def status_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each turbine for missing, duplicate or conflicting status rows that affect gold.

    The `finding` is the first of no_readings, no_status, conflicting, repeated and ok that applies.
    """
    reading_counts = (
        read_silver(spark, data_dir).groupBy("id").agg(F.count("*").alias("readings"))
    )
    status_counts = (
        read_status(spark, data_dir)
        .filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.count("*").alias("status_rows"),
            F.count_distinct("status").alias("statuses"),
        )
    )
    finding = (
        F.when(F.col("readings") == 0, "no_readings")
        .when(F.col("statuses") == 0, "no_status")
        .when(F.col("statuses") > 1, "conflicting")
        .when(F.col("status_rows") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        reading_counts.join(status_counts, "id", "full")
        .fillna(0)
        .withColumn("finding", finding)
    )


def clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find turbines with silver readings timestamped after arrival or implausibly long before it.

    The arrival time range affected by clock skew shows which readings to correct or delete.
    """
    is_ahead = F.col("ts") > F.col("landed_at")
    is_behind = shift_timestamp("ts", MAX_ARRIVAL_DELAY) < F.col("landed_at")
    affected_landed_at = F.when(is_ahead | is_behind, F.col("landed_at"))
    return (
        read_silver(spark, data_dir)
        .groupBy("id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_ahead).alias("ahead_rows"),
            F.count_if(is_behind).alias("behind_rows"),
            F.min(affected_landed_at).alias("first_landed_at"),
            F.max(affected_landed_at).alias("last_landed_at"),
        )
        .filter(F.isnotnull("first_landed_at"))
    )


def _distinct_estimate(sketches: Column) -> Column:
    sketch = F.hll_union_agg(sketches)
    # An unmerged HLL sketch's estimate depends on insertion order. A self-union forces it to use
    # only the registers, making the result independent of input order and partitioning.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_active_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct turbine counts from one HLL sketch per day."""
    daily_sketches = (
        read_silver(spark, data_dir)
        .filter(F.isnotnull("ts"))
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("id", SKETCH_BITS).alias("sketch"),
        )
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add("day", "days_later").alias("reading_day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("rows"))).alias("readings"),
            _distinct_estimate(F.when(is_same_day, F.col("sketch"))).alias("turbines"),
            _distinct_estimate(F.col("sketch")).alias("turbines_7d"),
        )
        .filter(F.isnotnull("readings"))
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each silver measure for setting alarm thresholds.

    Each estimate is one of the measure's finite values and has a rank error below 0.1%.
    """

    def summarize_column(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(finite_or_null(name)).alias("readings"),
            F.kll_sketch_agg_double(finite_or_null(name), QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )

    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([p / 100 for p in PERCENTILES])
    )
    return (
        read_silver(spark, data_dir)
        .agg(F.array(*map(summarize_column, MEASURES)).alias("summaries"))
        .select(F.inline("summaries"))
        .filter(F.col("readings") > 0)
        .withColumns({"pct": F.lit(list(PERCENTILES)), "estimate": estimates})
        .select("column_name", "readings", F.inline(F.arrays_zip("pct", "estimate")))
        .select("column_name", "pct", "readings", "estimate")
    )


# DuckDB reference queries that the tests compare job output against.

BRONZE_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) FILTER (x IS NULL) AS null_rows,
           count(*) FILTER (NOT isfinite(x)) AS non_finite_rows, count(f) AS finite_rows,
           min(f) AS min_value, max(f) AS max_value, avg(f) AS mean_value,
           stddev_samp(f) AS stddev_value
    FROM (SELECT {name} AS x, if(isfinite({name}), {name}, NULL) AS f FROM sensor_readings)
    """ for name in RAW_MEASURES)

LAYER_RECONCILIATION_SQL = f"""
WITH bronze AS (
    SELECT timezone('UTC', landed_at)::DATE AS landed_day, count(*) AS bronze_rows,
           count(rescued_data) AS rescued_rows,
           count(*) FILTER (rescued_data IS NULL AND id IS NULL) AS no_id_rows,
           count(id) FILTER (rescued_data IS NULL) AS silver_rows
    FROM sensor_readings GROUP BY ALL
), gold AS (
    SELECT timezone('UTC', r.landed_at)::DATE AS landed_day, count(*) AS joined,
           count(*) FILTER (s.id IS NULL) AS unmatched
    FROM ({SILVER_SQL}) r LEFT JOIN turbine_status s ON s.id = r.id GROUP BY ALL
)
SELECT bronze.*, coalesce(unmatched, 0) AS unmatched_rows,
       coalesce(joined, 0) - silver_rows AS extra_rows, coalesce(joined, 0) AS gold_rows
FROM bronze LEFT JOIN gold USING (landed_day)
"""

STATUS_JOIN_AUDIT_SQL = f"""
SELECT id, count(*) FILTER (is_reading) AS readings,
       count(*) FILTER (NOT is_reading) AS status_rows, count(DISTINCT status) AS statuses,
       CASE WHEN readings = 0 THEN 'no_readings' WHEN statuses = 0 THEN 'no_status'
            WHEN statuses > 1 THEN 'conflicting' WHEN status_rows > 1 THEN 'repeated'
            ELSE 'ok' END AS finding
FROM (
    SELECT id, true AS is_reading, NULL AS status FROM ({SILVER_SQL})
    UNION ALL SELECT id, false, status FROM turbine_status WHERE id IS NOT NULL
) GROUP BY id
"""

CLOCK_AUDIT_SQL = f"""
SELECT id, readings, count(*) FILTER (ts > landed_at) AS ahead_rows,
       count(*) FILTER (ts < landed_at) AS behind_rows, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS readings FROM ({SILVER_SQL}))
WHERE ts NOT BETWEEN landed_at - INTERVAL 30 DAYS AND landed_at GROUP BY id, readings
"""
