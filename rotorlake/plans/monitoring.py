"""Performance monitoring for deployed health models, and turbine maintenance ranking."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorlake.functions.confusion import confusion_scores
from rotorlake.functions.numeric import is_finite, indicator
from rotorlake.functions.times import DAY, shift_timestamp, utc_day
from rotorlake.operators.lookup import join_lookup, with_size_stats
from rotorlake.operators.ordering import with_row_index, with_exclusive_cumsum
from rotorlake.plans.layers import LATEST_STATUS_SQL, read_status, with_current_status
from rotorlake.schemas import (
    DAMAGED,
    FORECAST_DAMAGED,
    FORECAST_HEALTHY,
    HEALTH_MODEL,
    HEALTHY,
)
from rotorlake.sources.tables import read_table

SCORE_BANDS = 20


def is_valid_forecast() -> Column:
    """Check whether a logged forecast is a valid class (healthy or damaged)."""
    return F.col("status_forecast").isin(FORECAST_HEALTHY, FORECAST_DAMAGED)


def is_damage_forecast() -> Column:
    """Check whether a logged forecast predicts damage."""
    return F.col("status_forecast") == FORECAST_DAMAGED


def _has_valid_label() -> Column:
    return F.col("status").isin(HEALTHY, DAMAGED)


def _is_damaged() -> Column:
    return F.col("status") == DAMAGED


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, accuracy and F-scores per model version.

    Damaged is the positive class (label 1). Rows with an invalid forecast or label are excluded.
    """
    return (
        read_table(spark, data_dir, "status_forecasts")
        .filter(_has_valid_label() & is_valid_forecast())
        .groupBy("version_no")
        .agg(*confusion_scores(_is_damaged(), is_damage_forecast()))
    )


def forecast_monitor_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alarm rate and accuracy per model version and UTC day, with the version's stage.

    The alarm rate covers valid forecasts, and accuracy covers valid forecasts that also have a
    valid label.
    """
    is_valid = is_valid_forecast() & _has_valid_label()
    daily_metrics = (
        read_table(spark, data_dir, "status_forecasts")
        .groupBy("version_no", utc_day("ts").alias("reading_day"))
        .agg(
            F.count("*").alias("forecasts"),
            F.count_if(is_valid_forecast()).alias("answered"),
            F.avg(F.when(is_valid_forecast(), indicator(is_damage_forecast()))).alias(
                "damaged_share"
            ),
            F.avg(
                F.when(is_valid, indicator(_is_damaged() == is_damage_forecast()))
            ).alias("accuracy"),
        )
    )
    stages = (
        read_table(spark, data_dir, "model_versions")
        .filter(F.col("model_name") == HEALTH_MODEL)
        .select("version_no", "stage")
    )
    return daily_metrics.join(stages, "version_no", "left").select(
        "version_no",
        "reading_day",
        "stage",
        "forecasts",
        "answered",
        "damaged_share",
        "accuracy",
    )


def forecast_auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve per model version. Tied pairs count as 0.5.

    A cumulative sum over distinct scores gives the number of healthy rows ranked below each
    damaged row, which avoids a pairwise join.
    """
    scores = (
        read_table(spark, data_dir, "status_forecasts")
        .filter(_has_valid_label() & is_finite("damage_score"))
        .groupBy("version_no", "damage_score")
        .agg(
            F.count_if(_is_damaged()).alias("damaged"),
            F.count_if(~_is_damaged()).alias("healthy"),
        )
    )
    ranked = with_exclusive_cumsum(
        scores, ["version_no", "damage_score"], F.col("healthy"), "below"
    )
    # Pair counts overflow bigint at a few billion rows. Doubling keeps tie weights integral.
    positives = F.col("damaged").cast("decimal(18,0)")
    doubled_rank_sum = F.sum(positives * (2 * F.col("below") + F.col("healthy")))
    version_offset = F.sum(positives) * (2 * F.min("below"))
    pairs = F.sum("damaged").cast("double") * F.sum("healthy")
    return ranked.groupBy("version_no").agg(
        F.sum("damaged").alias("damaged_rows"),
        F.sum("healthy").alias("healthy_rows"),
        F.try_divide(
            (doubled_rank_sum - version_offset).cast("double"), 2 * pairs
        ).alias("auroc"),
    )


def alarm_thresholds(
    spark: SparkSession, data_dir: str, bands: int = SCORE_BANDS
) -> DataFrame:
    """Compute precision and recall at each alarm threshold, per model version.

    Each row is a score bin with `threshold` as its lower bound. For a well-calibrated version, the
    bin's `mean_score` is close to its `damaged_share`.
    """
    score = F.col("damage_score")
    # Floating-point error can leave `score * bands` just below a bin edge that the score reaches.
    nearest_edge = F.rint(score * bands)
    bin_index = F.when(nearest_edge / bands <= score, nearest_edge).otherwise(
        nearest_edge - 1
    )
    threshold = F.least(bin_index, F.lit(bands - 1)) / bands
    version_window = Window.partitionBy("version_no")
    cumsum_window = version_window.orderBy(F.desc("threshold"))
    alarms = F.sum("forecasts").over(cumsum_window)
    tp = F.sum("damaged").over(cumsum_window)
    return (
        read_table(spark, data_dir, "status_forecasts")
        .filter(_has_valid_label() & score.between(0, 1))
        .groupBy("version_no", threshold.alias("threshold"))
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(score).alias("mean_score"),
            F.count_if(_is_damaged()).alias("damaged"),
        )
        .withColumns(
            {
                "damaged_share": F.col("damaged") / F.col("forecasts"),
                "alarms": alarms,
                "precision_1": tp / alarms,
                "recall_1": F.try_divide(tp, F.sum("damaged").over(version_window)),
            }
        )
        .drop("damaged")
    )


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version with the previous version that scored the same readings.

    Unlike accuracy on different readings, a paired comparison shows whether a promotion helped.
    Each reading counts once, as correct only if all of the version's valid forecasts for it are.
    """
    outcomes = (
        read_table(spark, data_dir, "status_forecasts")
        .filter(
            F.isnotnull("id")
            & F.isnotnull("ts")
            & _has_valid_label()
            & is_valid_forecast()
        )
        .groupBy("id", "ts", "version_no")
        .agg(F.bool_and(_is_damaged() == is_damage_forecast()).alias("is_right"))
    )
    reading_window = Window.partitionBy("id", "ts").orderBy("version_no")
    is_correct = F.col("is_right")
    prev_correct = F.col("was_right")
    return (
        outcomes.withColumn(
            "earlier_version_no", F.lag("version_no").over(reading_window)
        )
        .withColumn("was_right", F.lag(is_correct).over(reading_window))
        .filter(F.isnotnull("earlier_version_no"))
        .groupBy("version_no", "earlier_version_no")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_correct & prev_correct).alias("both_right"),
            F.count_if(is_correct & ~prev_correct).alias("improved"),
            F.count_if(~is_correct & prev_correct).alias("worsened"),
        )
    )


def maintenance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank turbines by their share of damage forecasts over their last 24 hours of forecasts.

    The rank is the inspection priority. Ties are broken by forecast count (descending), then by
    id (ascending).
    """
    forecasts = (
        read_table(spark, data_dir, "status_forecasts")
        .filter(F.isnotnull("id") & F.isnotnull("ts") & is_valid_forecast())
        .select("id", "ts", indicator(is_damage_forecast()).alias("damaged"))
    )
    latest = with_size_stats(forecasts.groupBy("id").agg(F.max("ts").alias("last_ts")))
    is_recent = F.col("ts") > shift_timestamp("last_ts", -DAY)
    turbines = (
        join_lookup(forecasts, latest, ["id"], "inner", is_recent)
        .groupBy("id", "last_ts")
        .agg(F.count("*").alias("forecasts"), F.avg("damaged").alias("damaged_share"))
    )
    ranked = with_row_index(
        turbines, [F.desc("damaged_share"), F.desc("forecasts"), "id"], "place"
    )
    return with_current_status(ranked, read_status(spark, data_dir)).select(
        "id",
        (F.col("place") + 1).alias("place"),
        "last_ts",
        "forecasts",
        "damaged_share",
        "status",
    )


# DuckDB reference queries that the tests compare job output against.

CLASS_METRICS_SQL = """
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_1,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       coalesce(5 * tn / nullif(5 * tn + 4 * fp + fn, 0), 0) AS f2_0,
       ((tp + fn) * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
        + (tn + fp) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0))
       / (tp + fp + fn + tn) AS weighted_f1
FROM (
    SELECT version_no,
           count(*) FILTER (status = 'damaged' AND status_forecast = '1.0') AS tp,
           count(*) FILTER (status = 'healthy' AND status_forecast = '1.0') AS fp,
           count(*) FILTER (status = 'damaged' AND status_forecast = '0.0') AS fn,
           count(*) FILTER (status = 'healthy' AND status_forecast = '0.0') AS tn
    FROM status_forecasts GROUP BY version_no
) WHERE tp + fp + fn + tn > 0
"""

FORECAST_MONITOR_DAILY_SQL = """
SELECT f.version_no, timezone('UTC', ts)::DATE AS reading_day, stage, count(*) AS forecasts,
       count(answer) AS answered, avg((answer = 'damaged')::INT) AS damaged_share,
       avg((answer = status)::INT) FILTER (status IN ('healthy', 'damaged')) AS accuracy
FROM (
    SELECT *, CASE status_forecast WHEN '1.0' THEN 'damaged' WHEN '0.0' THEN 'healthy' END AS answer
    FROM status_forecasts
) f
LEFT JOIN model_versions v ON v.version_no = f.version_no AND model_name = 'turbine_health_gbt'
GROUP BY ALL
"""

FORECAST_AUROC_SQL = """
SELECT version_no, count(*) FILTER (status = 'damaged') AS damaged_rows,
       count(*) FILTER (status = 'healthy') AS healthy_rows,
       (sum(midrank) FILTER (status = 'damaged') - damaged_rows * (damaged_rows + 1) / 2)
       / nullif(damaged_rows * healthy_rows, 0) AS auroc
FROM (
    SELECT version_no, status, (rank() OVER w + count(*) OVER w) / 2 AS midrank
    FROM status_forecasts WHERE isfinite(damage_score) AND status IN ('healthy', 'damaged')
    WINDOW w AS (PARTITION BY version_no ORDER BY damage_score)
) GROUP BY version_no
"""

ALARM_THRESHOLDS_SQL = """
WITH scores AS (
    SELECT version_no, least(floor(damage_score * 20), 19) / 20 AS band, damage_score,
           (status = 'damaged')::INT AS damaged
    FROM status_forecasts WHERE damage_score BETWEEN 0 AND 1 AND status IN ('healthy', 'damaged')
)
SELECT version_no, threshold, count(*) FILTER (band = threshold) AS forecasts,
       avg(damage_score) FILTER (band = threshold) AS mean_score,
       avg(damaged) FILTER (band = threshold) AS damaged_share,
       count(*) FILTER (band >= threshold) AS alarms,
       avg(damaged) FILTER (band >= threshold) AS precision_1,
       sum(damaged) FILTER (band >= threshold) / nullif(sum(damaged), 0) AS recall_1
FROM (SELECT DISTINCT version_no, band AS threshold FROM scores) JOIN scores USING (version_no)
GROUP BY version_no, threshold
"""

VERSION_COMPARISON_SQL = """
WITH verdicts AS (
    SELECT id, ts, version_no, bool_and((status = 'damaged') = (status_forecast = '1.0')) AS ok
    FROM status_forecasts
    WHERE status IN ('healthy', 'damaged') AND status_forecast IN ('0.0', '1.0') GROUP BY ALL
)
SELECT a.version_no, b.version_no AS earlier_version_no, count(*) AS readings,
       count(*) FILTER (a.ok AND b.ok) AS both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS improved,
       count(*) FILTER (NOT a.ok AND b.ok) AS worsened
FROM verdicts a ASOF JOIN verdicts b ON a.id = b.id AND a.ts = b.ts AND a.version_no > b.version_no
GROUP BY ALL
"""

MAINTENANCE_RANKING_SQL = f"""
WITH answers AS (
    SELECT *, max(ts) OVER (PARTITION BY id) AS last_ts FROM status_forecasts
    WHERE id IS NOT NULL AND ts IS NOT NULL AND status_forecast IN ('0.0', '1.0')
), turbines AS (
    SELECT id, last_ts, count(*) AS forecasts,
           count(*) FILTER (status_forecast = '1.0') / count(*) AS damaged_share
    FROM answers WHERE ts > last_ts - INTERVAL 24 HOURS GROUP BY ALL
)
SELECT id, row_number() OVER (ORDER BY damaged_share DESC, forecasts DESC, id) AS place,
       last_ts, forecasts, damaged_share, status
FROM turbines LEFT JOIN ({LATEST_STATUS_SQL}) USING (id)
"""
