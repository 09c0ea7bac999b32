"""Damage alerts and their lead time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.operators.lookup import join_lookup, with_size_stats
from rotorlake.operators.runs import find_flagged_runs
from rotorlake.operators.skew import is_hot
from rotorlake.plans.layers import read_status
from rotorlake.plans.monitoring import is_damage_forecast, is_valid_forecast
from rotorlake.schemas import DAMAGED, HEALTHY
from rotorlake.session import truncate_lineage
from rotorlake.sources.tables import read_table


def get_damage_flags(forecasts: DataFrame) -> DataFrame:
    """Return `id`, `ts` and `flagged` (damage predicted) for valid forecasts with non-null keys."""
    valid_df = forecasts.filter(
        F.isnotnull("id") & F.isnotnull("ts") & is_valid_forecast()
    )
    return valid_df.select("id", "ts", is_damage_forecast().alias("flagged"))


def build_streak_alerts(streaks: DataFrame) -> DataFrame:
    """Return an alert at the third timestamp, if any, of each full streak of damage forecasts."""
    qualifying_streaks = streaks.filter(F.col("flagged") & F.isnotnull("third_ts"))
    return qualifying_streaks.select(
        "id", "first_ts", F.col("third_ts").alias("alert_ts")
    )


def damage_spans(status: DataFrame) -> DataFrame:
    """Return each turbine's first damaged timestamp and the last healthy timestamp before it."""
    damaged_by_id = status.filter(F.col("status") == DAMAGED).groupBy("id")
    first_damage = with_size_stats(
        damaged_by_id.agg(F.min("landed_at").alias("damaged_at"))
    )
    healthy = status.filter(F.col("status") == HEALTHY)
    is_before = F.expr("landed_at < damaged_at")
    return (
        join_lookup(healthy, first_damage, ["id"], "inner", is_before)
        .groupBy("id", "damaged_at")
        .agg(F.max("landed_at").alias("healthy_at"))
    )


def damage_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert outcome and lead time for each turbine that went from healthy to damaged.

    Only forecasts in the interval [`healthy_at`, `damaged_at`) count, though an alert's streak may
    start earlier. A turbine with no forecasts in that interval is `unobserved`.
    """
    spans = with_size_stats(damage_spans(read_status(spark, data_dir)))
    flags = get_damage_flags(read_table(spark, data_dir, "status_forecasts"))
    deduped_flags = truncate_lineage(
        join_lookup(flags, spans, ["id"], "inner", F.col("ts") < F.col("damaged_at"))
        .groupBy("id", "ts", (F.col("ts") >= F.col("healthy_at")).alias("in_span"))
        .agg(F.bool_or("flagged").alias("flagged"))
    )
    counts = deduped_flags.groupBy("id").agg(F.count_if("in_span").alias("moments"))
    alerts = build_streak_alerts(
        find_flagged_runs(deduped_flags, is_hot(deduped_flags, ["id"]))
    )
    in_span = join_lookup(
        alerts, spans, ["id"], "inner", F.col("alert_ts") >= F.col("healthy_at")
    )
    first_alerts = in_span.groupBy("id").agg(F.min("alert_ts").alias("first_alert_ts"))
    lead_seconds = F.expr(
        "(unix_micros(damaged_at) - unix_micros(first_alert_ts)) div 1000000"
    )
    outcome = (
        F.when(F.isnotnull("first_alert_ts"), "warned")
        .when(F.col("moments") == 0, "unobserved")
        .otherwise("not_warned")
    )
    return (
        spans.join(counts, "id", "left")
        .join(first_alerts, "id", "left")
        .fillna({"moments": 0})
        .select("id", "healthy_at", "damaged_at", "moments", "first_alert_ts")
        .withColumns({"lead_seconds": lead_seconds, "outcome": outcome})
    )


# Equivalent DuckDB queries, used by the tests to verify the job outputs.

DAMAGE_ALERTS_SQL = """
SELECT id, ts AS first_ts, lead(ts, 2) OVER w AS alert_ts
FROM (
    SELECT id, ts, bool_or(status_forecast = '1.0') AS damaged FROM status_forecasts
    WHERE id IS NOT NULL AND ts IS NOT NULL AND status_forecast IN ('0.0', '1.0') GROUP BY ALL
)
WINDOW w AS (PARTITION BY id ORDER BY ts)
QUALIFY damaged AND NOT lag(damaged, 1, false) OVER w
    AND lead(damaged, 1) OVER w AND lead(damaged, 2) OVER w
"""

DAMAGE_LEAD_TIME_SQL = f"""
WITH spans AS (
    SELECT id, max(landed_at) AS healthy_at, damaged_at
    FROM turbine_status JOIN (
        SELECT id, min(landed_at) AS damaged_at FROM turbine_status
        WHERE status = 'damaged' GROUP BY id
    ) USING (id)
    WHERE status = 'healthy' AND landed_at < damaged_at GROUP BY id, damaged_at
), seen AS (
    SELECT *, (
        SELECT count(DISTINCT ts) FROM status_forecasts f
        WHERE f.id = spans.id AND status_forecast IN ('0.0', '1.0')
          AND ts >= healthy_at AND ts < damaged_at
    ) AS moments, (
        SELECT min(alert_ts) FROM ({DAMAGE_ALERTS_SQL}) a
        WHERE a.id = spans.id AND alert_ts >= healthy_at AND alert_ts < damaged_at
    ) AS first_alert_ts
    FROM spans
)
SELECT *, (epoch_us(damaged_at) - epoch_us(first_alert_ts)) // 1000000 AS lead_seconds,
       CASE WHEN first_alert_ts IS NOT NULL THEN 'warned' WHEN moments = 0 THEN 'unobserved'
            ELSE 'not_warned' END AS outcome
FROM seen
"""
