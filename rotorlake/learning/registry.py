"""Run log and model registry, stored as two versioned tables alongside the saved models."""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorlake.functions.numeric import finite_or_null, is_finite
from rotorlake.operators import revisions
from rotorlake.schemas import HEALTH_MODEL, HEALTH_TAG, SOURCE_TABLES
from rotorlake.sources.tables import create_local_df, read_table
from rotorlake.sources.versioned import VersionedTable
from rotorlake.workspace import Workspace

FINISHED = "FINISHED"
FAILED = "FAILED"

PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGES = ("None", "Staging", PRODUCTION, ARCHIVED)

# A run's f1 must exceed this threshold for its model to be promoted.
F1_THRESHOLD = 0.8
SHORTLIST_SIZE = 3


def _is_finished() -> Column:
    return F.col("run_status") == FINISHED


def _passes_gate() -> Column:
    return _is_finished() & is_finite("f1") & (F.col("f1") > F1_THRESHOLD)


def get_best_runs(
    runs_df: DataFrame, tag: str = HEALTH_TAG, places: int = SHORTLIST_SIZE
) -> DataFrame:
    """Return the top runs that pass the quality gate, ranked in `place` by f1, then recency."""
    sort_cols = [F.desc("f1"), F.desc("started_at"), F.asc("run_id")]
    eligible_df = runs_df.filter((F.col("model_tag") == tag) & _passes_gate()).orderBy(
        *sort_cols
    )
    rank = F.row_number().over(Window.partitionBy("model_tag").orderBy(*sort_cols))
    return eligible_df.limit(places).withColumn("place", rank)


def _is_model(name: str) -> Column:
    return F.col("model_name") == name


def _archive_production_stage(name: str) -> Column:
    is_production = _is_model(name) & (F.col("stage") == PRODUCTION)
    return F.when(is_production, ARCHIVED).otherwise(F.col("stage"))


class ModelStore:
    """Manage a workspace's saved models and its `model_runs` and `model_versions` tables."""

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self.runs = self._table("model_runs")
        self.versions = self._table("model_versions")

    def _table(self, name: str) -> VersionedTable:
        workspace = self._workspace
        path = f"{workspace.models_folder}/{name}"
        return VersionedTable(workspace.spark, path, workspace.name(name)).create(
            SOURCE_TABLES[name]
        )

    def _row(self, table: str, **values: object) -> DataFrame:
        schema = SOURCE_TABLES[table]
        return create_local_df(
            self._workspace.spark, [[values.get(n) for n in schema.names]], schema
        )

    def model_folder(self, run_id: str) -> str:
        """Return the path of a run's saved model."""
        return f"{self._workspace.models_folder}/saved/{run_id}"

    def log_run(
        self,
        model: PipelineModel,
        started_at: datetime,
        metrics: Mapping[str, float],
        tag: str = HEALTH_TAG,
    ) -> str:
        """Save a model, log a finished run with its depth and metrics, and return the run ID."""
        run_id = uuid.uuid4().hex
        model.write().session(self._workspace.spark).save(self.model_folder(run_id))
        self._log(run_id, tag, FINISHED, started_at=started_at, **metrics)
        return run_id

    def log_failure(self, started_at: datetime, tag: str = HEALTH_TAG) -> None:
        """Log a failed run that produced no model."""
        self._log(uuid.uuid4().hex, tag, FAILED, started_at=started_at)

    def _log(self, run_id: str, tag: str, status: str, **values: object) -> None:
        values |= {"run_id": run_id, "model_tag": tag, "run_status": status}
        self.runs.append(self._row("model_runs", ended_at=datetime.now(UTC), **values))

    def promote(self, run_id: str, name: str = HEALTH_MODEL) -> int:
        """Register a run as the production version and archive the previous one in one commit.

        Raise `ValueError` if a run logged under another tag is promoted as the health model.
        """
        is_tag_mismatch = (F.col("run_id") == run_id) & (
            F.col("model_tag") != HEALTH_TAG
        )
        if (
            name == HEALTH_MODEL
            and not self.runs.read().filter(is_tag_mismatch).isEmpty()
        ):
            raise ValueError(
                f"run {run_id} is no health model; give it a name of its own"
            )
        versions_df = self.versions.read()
        version_no = 1 + (
            versions_df.filter(_is_model(name)).agg(F.max("version_no")).first()[0] or 0
        )
        new_version_df = self._row(
            "model_versions",
            model_name=name,
            version_no=version_no,
            run_id=run_id,
            stage=PRODUCTION,
            created_at=datetime.now(UTC),
        )
        updated_df = versions_df.withColumn("stage", _archive_production_stage(name))
        revisions.overwrite(self.versions, updated_df.unionByName(new_version_df))
        return version_no

    def promote_best(
        self,
        runs_df: DataFrame | None = None,
        name: str = HEALTH_MODEL,
        tag: str = HEALTH_TAG,
    ) -> int | None:
        """Promote the best run in `runs_df` (default: the run log) if it passes the quality gate."""
        best_run = get_best_runs(
            self.runs.read() if runs_df is None else runs_df, tag, places=1
        ).first()
        return self.promote(best_run.run_id, name) if best_run else None

    def transition(self, version_no: int, stage: str, name: str = HEALTH_MODEL) -> None:
        """Set a version's stage. Moving to production archives the current production version."""
        if stage not in STAGES:
            raise ValueError(f"the stage must be one of {STAGES}, not {stage!r}")
        versions_df = self.versions.read()
        is_target = _is_model(name) & (F.col("version_no") == version_no)
        if versions_df.filter(is_target).isEmpty():
            raise LookupError(f"model {name} has no version {version_no}")
        other_stages = (
            _archive_production_stage(name) if stage == PRODUCTION else F.col("stage")
        )
        updated_df = versions_df.withColumn(
            "stage", F.when(is_target, stage).otherwise(other_stages)
        )
        revisions.overwrite(self.versions, updated_df)

    def locate(self, name: str = HEALTH_MODEL, stage: str = PRODUCTION) -> str:
        """Return the path of the model's latest version in the given stage."""
        versions_df = self.versions.read().filter(
            _is_model(name) & (F.col("stage") == stage)
        )
        latest_version = versions_df.orderBy(F.desc("version_no")).first()
        if latest_version is None:
            raise LookupError(f"model {name} has no version in stage {stage}")
        return self.model_folder(latest_version.run_id)

    def load(self, name: str = HEALTH_MODEL, stage: str = PRODUCTION) -> PipelineModel:
        """Load the model's latest version in the given stage."""
        return (
            PipelineModel.read()
            .session(self._workspace.spark)
            .load(self.locate(name, stage))
        )


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three finished health classifier runs that pass the quality gate."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return get_best_runs(runs_df).select(
        "run_id", "place", "f1", "accuracy", "max_depth"
    )


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise health classifier run counts, quality gate passes and f1 by tree depth."""
    f1 = F.when(_is_finished(), finite_or_null("f1"))
    return (
        read_table(spark, data_dir, "model_runs")
        .filter(F.col("model_tag") == HEALTH_TAG)
        .groupBy("max_depth")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(_is_finished()).alias("finished"),
            F.count_if(_passes_gate()).alias("passed"),
            F.avg(f1).alias("mean_f1"),
            F.max(f1).alias("best_f1"),
        )
    )


def promote_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the best health model run to production and return the updated registry.

    The previous production version is archived in the same commit. If no run passes the quality
    gate, the registry is unchanged.
    """
    store = ModelStore(Workspace.scratch(spark))
    store.versions.append(read_table(spark, data_dir, "model_versions"))
    store.promote_best(read_table(spark, data_dir, "model_runs"))
    return store.versions.read().drop("created_at")


# Equivalent DuckDB queries, used by the tests to verify the job outputs.

BEST_RUNS_SQL = """
SELECT run_id, row_number() OVER (ORDER BY f1 DESC, started_at DESC, run_id)::INT AS place, f1,
       accuracy, max_depth
FROM model_runs
WHERE model_tag = 'turbine_gbt' AND run_status = 'FINISHED' AND isfinite(f1) AND f1 > 0.8::DOUBLE
QUALIFY place <= 3
"""

RUN_LOG_SUMMARY_SQL = """
SELECT max_depth, count(*) AS runs, count(*) FILTER (run_status = 'FINISHED') AS finished,
       count(*) FILTER (x > 0.8::DOUBLE) AS passed, avg(x) AS mean_f1, max(x) AS best_f1
FROM (SELECT *, if(run_status = 'FINISHED' AND isfinite(f1), f1, NULL) AS x FROM model_runs)
WHERE model_tag = 'turbine_gbt' GROUP BY max_depth
"""

PROMOTED_REGISTRY_SQL = f"""
WITH best AS (SELECT run_id FROM ({BEST_RUNS_SQL}) WHERE place = 1)
SELECT model_name, version_no, run_id,
       if(model_name = 'turbine_health_gbt' AND stage = 'Production' AND EXISTS (FROM best),
          'Archived', stage) AS stage
FROM model_versions
UNION ALL SELECT 'turbine_health_gbt', (
    SELECT coalesce(max(version_no), 0) + 1 FROM model_versions
    WHERE model_name = 'turbine_health_gbt'
), run_id, 'Production' FROM best
"""
