"""Retrain on ingested readings and promote the new model only if it outperforms production."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.confusion import confusion_scores
from rotorlake.learning.classifier import DEFAULT_DEPTH, HealthModel, fit_health_model
from rotorlake.learning.features import is_usable, usable_rows
from rotorlake.learning.lifecycle import deploy, get_run_metrics
from rotorlake.learning.registry import F1_THRESHOLD, ModelStore
from rotorlake.plans.layers import label_as_of, read_silver, read_status
from rotorlake.schemas import CHANNELS, DAMAGED
from rotorlake.sources.tables import create_local_df, read_table
from rotorlake.workspace import Workspace

LABELLED_GOLD_TABLE = "turbine_gold_as_of"

TEST_START = datetime(2020, 7, 20, tzinfo=UTC)

COMPARISON_REPORT_SCHEMA = (
    "model_role string, training_rows bigint, test_rows bigint, damaged_rows bigint, tp bigint, "
    "fp bigint, fn bigint, tn bigint, f1 double, in_production boolean"
)


class ModelComparison(NamedTuple):
    """Both models' `confusion_scores` on the same test set, with damaged as the positive class."""

    champion: Row
    challenger: Row
    promoted: bool


def store_labelled_gold(
    workspace: Workspace, silver_df: DataFrame, status_df: DataFrame
) -> DataFrame:
    """Label each reading with the status as of its timestamp and overwrite the gold table."""
    readings_df = silver_df.select("id", "ts", *CHANNELS)
    return workspace.overwrite(LABELLED_GOLD_TABLE, label_as_of(readings_df, status_df))


def run_champion_challenger(
    store: ModelStore,
    gold_df: DataFrame,
    test_start: datetime,
    depth: int = DEFAULT_DEPTH,
) -> ModelComparison:
    """Fit a challenger on readings before `test_start` and evaluate both models on the rest.

    The challenger is always logged, and promoted if it passes the gate and beats the champion.
    """
    started_at = datetime.now(UTC)
    champion = HealthModel(store.load())
    usable_df = gold_df.filter(is_usable())
    train_df = usable_df.filter(F.col("ts") < test_start).select("status", *CHANNELS)
    challenger = fit_health_model(train_df, [depth], keys=())

    def evaluate_model(model: HealthModel) -> Row:
        score_exprs = confusion_scores(
            F.col("status") == DAMAGED, F.col("forecast_label") == DAMAGED
        )
        return (
            model.score(usable_df.filter(F.col("ts") >= test_start))
            .agg(*score_exprs)
            .first()
        )

    champion_scores = evaluate_model(champion)
    challenger_scores = evaluate_model(challenger)
    run_id = store.log_run(
        challenger.pipeline, started_at, get_run_metrics(challenger, challenger_scores)
    )
    if promoted := challenger_scores.f2_0 > max(F1_THRESHOLD, champion_scores.f2_0):
        store.promote(run_id)
    return ModelComparison(champion_scores, challenger_scores, promoted)


def retrain_from_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a champion fitted on the training table with a challenger fitted on the gold table.

    Both are trained on readings before 20 July 2020 and evaluated on gold readings from that date
    onwards. The result is empty unless each training set contains both classes.
    """
    workspace = Workspace.scratch(spark)
    is_train = F.col("ts") < TEST_START
    silver_df = read_silver(spark, data_dir)
    status_df = read_status(spark, data_dir)
    gold_df = store_labelled_gold(workspace, silver_df, status_df)
    champion_train_df = usable_rows(
        read_table(spark, data_dir, "labelled_readings").filter(is_train)
    )
    class_counts = {
        role: [count for _, count in df.groupBy("status").count().collect()]
        for role, df in (
            ("champion", champion_train_df),
            ("challenger", gold_df.filter(is_usable() & is_train)),
        )
    }
    if any(len(counts) < 2 for counts in class_counts.values()):
        return create_local_df(spark, [], COMPARISON_REPORT_SCHEMA)

    store = ModelStore(workspace)
    deploy(store, champion_train_df)
    comparison = run_champion_challenger(store, gold_df, TEST_START)
    report_rows = []
    for role, counts in class_counts.items():
        scores = getattr(comparison, role)
        confusion_counts = (scores.tp, scores.fp, scores.fn, scores.tn)
        row_counts = (sum(counts), sum(confusion_counts), scores.tp + scores.fn)
        in_production = comparison.promoted == (role == "challenger")
        report_rows.append(
            (role, *row_counts, *confusion_counts, scores.f2_0, in_production)
        )
    return create_local_df(spark, report_rows, COMPARISON_REPORT_SCHEMA)
