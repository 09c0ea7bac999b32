"""Health model lifecycle: training, deployment and publishing predictions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rotorlake.learning.classifier import (
    DEFAULT_DEPTH,
    DEPTHS,
    HealthModel,
    evaluate,
    fit_health_model,
)
from rotorlake.learning.features import (
    MAX_FIT_ROWS,
    is_held_out,
    read_usable,
    usable_rows,
)
from rotorlake.learning.registry import ModelStore
from rotorlake.learning.sql_scoring import SQL_FUNCTION, register_sql_function
from rotorlake.plans.dashboards import compute_forecast_accuracy
from rotorlake.schemas import CHANNELS
from rotorlake.sources.tables import create_local_df, read_table
from rotorlake.workspace import Workspace

PREDICTIONS_TABLE = "turbine_ml_predictions"

TRAINING_REPORT_SCHEMA = "row_id bigint, status string, is_test boolean, label double, prediction double, max_depth int"
LIFECYCLE_REPORT_SCHEMA = (
    "usable_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, precision_1 double, "
    "accuracy double, f1 double, promoted boolean, dashboard_accuracy double"
)


@dataclass(frozen=True)
class TrainingRun:
    """A logged run, its model, and the model's `confusion_scores` on the held-out rows."""

    run_id: str
    model: HealthModel
    held_out: Row


def get_run_metrics(model: HealthModel, scores: Row) -> dict[str, float]:
    """Extract the run log metrics from a model and its `confusion_scores`."""
    return {
        "max_depth": model.trees.getMaxDepth(),
        "precision_1": scores.precision_1,
        "accuracy": scores.accuracy,
        "f1": scores.f2_0,
    }


def train(
    store: ModelStore,
    usable_df: DataFrame,
    depths: Sequence[int] = DEPTHS,
    max_rows: int | None = MAX_FIT_ROWS,
) -> TrainingRun:
    """Train a model, evaluate it on a 10% holdout set, save it and log the run.

    The logged `f1`, which the quality gate checks, is actually the F2 score for label 0.
    """
    started_at = datetime.now(UTC)
    try:
        model = fit_health_model(usable_df.filter(~is_held_out()), depths)
        scores = evaluate(
            model.pipeline, model.with_label(usable_df.filter(is_held_out()))
        )
    except Exception:
        store.log_failure(started_at)
        raise
    run_id = store.log_run(model.pipeline, started_at, get_run_metrics(model, scores))
    return TrainingRun(run_id, model, scores)


def deploy(store: ModelStore, usable_df: DataFrame, depth: int = DEFAULT_DEPTH) -> int:
    """Fit a model at a known-good depth and promote it, bypassing the quality gate."""
    started_at = datetime.now(UTC)
    model = fit_health_model(usable_df, [depth])
    return store.promote(
        store.log_run(model.pipeline, started_at, {"max_depth": depth})
    )


def serve_production_model(workspace: Workspace) -> HealthModel:
    """Load the production model and register it as the SQL function `get_turbine_status`."""
    model = HealthModel(ModelStore(workspace).load())
    register_sql_function(workspace.spark, model)
    return model


def publish_predictions(workspace: Workspace, readings_df: DataFrame) -> DataFrame:
    """Score the readings with the production model and overwrite the predictions table."""
    return workspace.overwrite(
        PREDICTIONS_TABLE, serve_production_model(workspace).score(readings_df)
    )


def run_lifecycle(
    workspace: Workspace,
    labelled_df: DataFrame,
    depths: Sequence[int] = DEPTHS,
    max_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Train and log a model, then promote, score and evaluate it if it passes the quality gate."""
    store = ModelStore(workspace)
    usable_df = usable_rows(labelled_df)
    run = train(store, usable_df, depths, max_rows)
    scores = run.held_out
    run_df = store.runs.read().filter(F.col("run_id") == run.run_id)
    promoted = store.promote_best(run_df) is not None
    dashboard_accuracy = None
    if promoted:
        (dashboard_accuracy,) = compute_forecast_accuracy(
            publish_predictions(workspace, labelled_df)
        ).first()
    counts = (usable_df.count(), scores.tp, scores.fp, scores.fn, scores.tn)
    metrics = (scores.precision_1, scores.accuracy, scores.f2_0)
    report_row = (*counts, *metrics, promoted, dashboard_accuracy)
    return create_local_df(workspace.spark, [report_row], LIFECYCLE_REPORT_SCHEMA)


def train_health_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune and log the classifier, and return each usable row's label and prediction.

    The depth is chosen by two-fold cross-validation. Rows flagged `is_test` are excluded from
    all fitting. Label 1 is the minority class.
    """
    usable_df = read_usable(spark, data_dir)
    if usable_df.isEmpty():
        return create_local_df(spark, [], TRAINING_REPORT_SCHEMA)
    model = train(ModelStore(Workspace.scratch(spark)), usable_df).model
    return model.pipeline.transform(model.with_label(usable_df)).select(
        "row_id",
        "status",
        is_held_out().alias("is_test"),
        "label",
        "prediction",
        F.lit(model.trees.getMaxDepth()).alias("max_depth"),
    )


def score_health_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a model, score the full training table and return the published predictions."""
    workspace = Workspace.scratch(spark)
    labelled_df = read_table(spark, data_dir, "labelled_readings")
    deploy(ModelStore(workspace), usable_rows(labelled_df))
    return publish_predictions(workspace, labelled_df).select(
        "row_id", "id", "status", "scored", "status_forecast", "forecast_label"
    )


def score_health_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy a model and score the full training table using its SQL function."""
    workspace = Workspace.scratch(spark)
    labelled_df = read_table(spark, data_dir, "labelled_readings")
    deploy(ModelStore(workspace), usable_rows(labelled_df))
    serve_production_model(workspace)
    forecast_expr = f"{SQL_FUNCTION}(struct({', '.join(CHANNELS)})) AS status_forecast"
    return labelled_df.selectExpr("row_id", "id", "status", forecast_expr)


def model_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model lifecycle end to end, starting from an empty registry.

    Return one row with the holdout metrics and, if the model was promoted, the dashboard
    accuracy of the published predictions.
    """
    labelled_df = read_table(spark, data_dir, "labelled_readings")
    if usable_rows(labelled_df).isEmpty():
        return create_local_df(
            spark,
            [(0, 0, 0, 0, 0, 0.0, 0.0, 0.0, False, None)],
            LIFECYCLE_REPORT_SCHEMA,
        )
    return run_lifecycle(Workspace.scratch(spark), labelled_df)
