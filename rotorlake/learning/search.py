"""Grid search over model families and their hyperparameters."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    Classifier,
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.confusion import confusion_scores
from rotorlake.functions.numeric import all_finite
from rotorlake.learning.features import (
    MAX_FIT_ROWS,
    SEED,
    build_assembler,
    hash_uniform,
    max_parallel_fits,
    laid_out_for_fitting,
    with_damage_label,
)
from rotorlake.learning.registry import ModelStore
from rotorlake.plans.provisioning import drop_incomplete_rows
from rotorlake.schemas import DAMAGED, HEALTHY, MEASURES
from rotorlake.session import run_in_parallel
from rotorlake.sources.tables import create_local_df, read_table
from rotorlake.workspace import Workspace

SEARCH_TAG = "turbine_automl"
TRIALS_TABLE = "automl_trials"

TRAINING_FRACTION = 0.7
VALIDATION_FRACTION = 0.15

LEADERBOARD_SCHEMA = (
    "place int, family string, settings string, training_rows bigint, validation_f1 double, "
    "validation_accuracy double, test_f1 double, test_accuracy double, chosen boolean"
)


@dataclass(frozen=True)
class ModelFamily:
    """A classifier type and its hyperparameter grid."""

    name: str
    estimator: type[Classifier]
    settings: Mapping[str, Sequence]

    def candidates(self) -> list[tuple[str, Classifier]]:
        """Return a (parameters as JSON, estimator) pair for each hyperparameter combination."""
        base, grid = self.estimator(), ParamGridBuilder()
        if base.hasParam("seed"):
            base.setSeed(SEED)
        for name, values in self.settings.items():
            grid.addGrid(base.getParam(name), list(values))
        return [
            (
                json.dumps({param.name: value for param, value in params.items()}),
                base.copy(params),
            )
            for params in grid.build()
        ]


MODEL_FAMILIES = (
    ModelFamily(
        "boosted_trees",
        GBTClassifier,
        {"maxDepth": [3, 6], "maxIter": [10], "stepSize": [0.3]},
    ),
    ModelFamily(
        "random_forest", RandomForestClassifier, {"maxDepth": [6, 10], "numTrees": [20]}
    ),
    ModelFamily("decision_tree", DecisionTreeClassifier, {"maxDepth": [4, 8]}),
    ModelFamily("logistic_regression", LogisticRegression, {"regParam": [0.001, 0.1]}),
    ModelFamily("naive_bayes", NaiveBayes, {"modelType": ["gaussian"]}),
)


@dataclass(frozen=True)
class _Trial:
    family: str
    settings: str
    model: Model
    validation: Row
    test: Row


def _assign_splits(complete_df: DataFrame) -> DataFrame:
    """Assign splits by hashing the features, so duplicate readings cannot leak across splits."""
    split_key = hash_uniform("search", MEASURES)
    split = (
        F.when(split_key < TRAINING_FRACTION, "training")
        .when(split_key < TRAINING_FRACTION + VALIDATION_FRACTION, "validation")
        .otherwise("test")
    )
    usable_df = complete_df.filter(
        F.col("status").isin(HEALTHY, DAMAGED) & all_finite(MEASURES)
    )
    return with_damage_label(usable_df).withColumn("share", split)


def search_models(
    workspace: Workspace,
    complete_df: DataFrame,
    families: Sequence[ModelFamily] = MODEL_FAMILIES,
    max_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit every candidate on the channel and speed features and publish the leaderboard.

    All candidates use the same training split, capped at `max_rows`, and are ranked by weighted
    F1 on the validation split. The test split does not affect the ranking, so it gives an unbiased
    estimate. The best model is saved and logged under `SEARCH_TAG`. Its features differ from the
    health model's, so it can only be registered under a different name.
    """
    started_at = datetime.now(UTC)
    assembler = build_assembler(MEASURES)
    split_df = _assign_splits(complete_df)
    is_train = F.col("share") == "training"
    if split_df.select("share").distinct().count() < 3:
        raise ValueError("there are too few usable rows to train, validate and test on")
    with laid_out_for_fitting(split_df.filter(is_train), (), max_rows) as (train_df, _):
        train_count = train_df.count()
        holdout_df = assembler.transform(split_df.filter(~is_train))

        def run_trial(candidate: tuple[str, str, Classifier]) -> _Trial:
            family, params_json, estimator = candidate
            model = estimator.fit(assembler.transform(train_df))
            score_exprs = confusion_scores(
                F.col("label") == 1, F.col("prediction") == 1
            )
            scores_df = model.transform(holdout_df).groupBy("share").agg(*score_exprs)
            return _Trial(
                family,
                params_json,
                model,
                **{row.share: row for row in scores_df.collect()}
            )

        candidates = [
            (family.name, *candidate)
            for family in families
            for candidate in family.candidates()
        ]
        parallelism = max_parallel_fits(workspace.spark, train_count)
        trials = run_in_parallel(workspace.spark, run_trial, candidates, parallelism)

    trials.sort(key=lambda trial: -trial.validation.weighted_f1)
    best_trial = trials[0]
    metrics = {
        "precision_1": best_trial.test.precision_1,
        "accuracy": best_trial.test.accuracy,
        "f1": best_trial.test.f2_0,
    }
    best_pipeline = PipelineModel([assembler, best_trial.model])
    ModelStore(workspace).log_run(best_pipeline, started_at, metrics, SEARCH_TAG)
    leaderboard = [
        (
            rank,
            trial.family,
            trial.settings,
            train_count,
            trial.validation.weighted_f1,
            trial.validation.accuracy,
            trial.test.weighted_f1,
            trial.test.accuracy,
            trial is best_trial,
        )
        for rank, trial in enumerate(trials, start=1)
    ]
    return workspace.overwrite(
        TRIALS_TABLE, create_local_df(workspace.spark, leaderboard, LEADERBOARD_SCHEMA)
    )


def automl_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search five model families on the complete training rows and return the leaderboard."""
    complete_df = drop_incomplete_rows(read_table(spark, data_dir, "labelled_readings"))
    return search_models(Workspace.scratch(spark), complete_df)
