"""Commands that train, promote and apply models."""

from pyspark.sql import DataFrame

from rotorlake.cli.commands import Command, Job, Option, instant
from rotorlake.learning import lifecycle, retraining
from rotorlake.learning.classifier import DEPTHS
from rotorlake.learning.features import MAX_FIT_ROWS
from rotorlake.learning.power_model import publish_power_prediction
from rotorlake.learning.registry import STAGES, ModelStore
from rotorlake.learning.search import search_models
from rotorlake.plans.layers import SILVER_TABLE
from rotorlake.plans.provisioning import TRAINING_TABLE, drop_incomplete_rows
from rotorlake.streaming.status import STATUS_TABLE

DEPTHS_OPTION = Option("--depths", nargs="+", type=int, default=DEPTHS)
_MAX_ROWS_OPTION = Option(
    "--max-rows", type=int, default=MAX_FIT_ROWS, help="the most rows to fit on"
)


def _read_labelled_readings(job: Job) -> DataFrame:
    return job.loaded(TRAINING_TABLE, "labelled_readings")


def train(job: Job) -> DataFrame:
    """Train and log a health model, promote it if it passes the quality gate, and run scoring."""
    training_params = job.options.depths, job.options.max_rows
    return lifecycle.run_lifecycle(
        job.workspace, _read_labelled_readings(job), *training_params
    )


def retrain(job: Job) -> retraining.ModelComparison:
    """Train a challenger on the ingested readings and promote it if it outperforms production."""
    workspace = job.workspace
    silver_df = workspace.read(SILVER_TABLE)
    status_df = workspace.read(STATUS_TABLE)
    gold = retraining.store_labelled_gold(workspace, silver_df, status_df)
    return retraining.run_champion_challenger(
        ModelStore(workspace), gold, job.options.tested_from
    )


def score(job: Job) -> DataFrame:
    """Publish the production model's forecasts for the training table."""
    return lifecycle.publish_predictions(job.workspace, _read_labelled_readings(job))


def stage(job: Job) -> DataFrame:
    """Transition a health model version to another stage, for instance to roll back."""
    store = ModelStore(job.workspace)
    store.transition(job.options.version, job.options.stage)
    return store.versions.read()


def search(job: Job) -> DataFrame:
    """Search over model families and hyperparameters and publish the ranked trials."""
    return search_models(
        job.workspace, drop_incomplete_rows(_read_labelled_readings(job))
    )


def predict_power(job: Job) -> DataFrame:
    """Fit a model of expected power from wind data and publish the power prediction table."""
    return publish_power_prediction(job.workspace, job.table("power_readings"))


COMMANDS = (
    Command(train, [DEPTHS_OPTION, _MAX_ROWS_OPTION]),
    Command(
        retrain,
        [Option("tested_from", type=instant, help="where the test readings begin")],
    ),
    Command(score),
    Command(stage, [Option("version", type=int), Option("stage", choices=STAGES)]),
    Command(search),
    Command(predict_power),
)
