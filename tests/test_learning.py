"""Tests for training, the model registry and scoring, using holdout data and NumPy references."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rotorlake.learning import (
    features,
    lifecycle,
    power_model,
    retraining,
    search,
)
from rotorlake.learning.registry import ModelStore
from rotorlake.plans.layers import SILVER_SQL
from rotorlake.schemas import CHANNELS
from rotorlake.sources.tables import read_table
from rotorlake.streaming import scoring
from rotorlake.workspace import Workspace
from tests.odd_tables import make_labelled_rows
from tests.support import (
    assert_same_rows,
    at,
    write_source_file,
    query_finite_rows,
    make_source_df,
    get_dataset_dir,
)

INSPECTED_SQL = "FROM labelled_readings WHERE status IN ('healthy', 'damaged')"


@pytest.fixture(scope="module")
def data_dir():
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="module")
def usable(data_dir):
    return query_finite_rows(INSPECTED_SQL, CHANNELS, data_dir)


@pytest.fixture(scope="module")
def mostly_damaged(spark):
    return make_source_df(
        spark, "labelled_readings", make_labelled_rows(800, damaged_share=0.7)
    )


@pytest.fixture(scope="module")
def deployed(spark, mostly_damaged):
    """Return a workspace whose production model indexes "damaged" as label 0."""
    workspace = Workspace.scratch(spark)
    lifecycle.deploy(
        ModelStore(workspace), features.usable_rows(mostly_damaged), depth=3
    )
    return workspace


def test_split_holds_out_ten_percent_regardless_of_partitioning(spark, data_dir):
    split_df = features.train_test_split(spark, data_dir)
    for _, group in split_df.toPandas().groupby("status", dropna=False):
        assert (
            abs(group.is_test.sum() - 0.1 * len(group))
            <= 1.5 * math.sqrt(len(group)) + 2
        )
    repartitioned_df = read_table(spark, data_dir, "labelled_readings").repartition(7)
    assert_same_rows(
        repartitioned_df.select("row_id", "status", features.is_held_out()), split_df
    )


def test_scaler_applies_stored_stddev_to_new_rows(spark, workspace):
    def make_readings(*values):
        rows = [{**dict.fromkeys(CHANNELS, 0.1), "an3": value} for value in values]
        return make_source_df(spark, "labelled_readings", rows)

    features.fit_scaler(workspace, make_readings(1.0, 3.0, 5.0))
    assert_same_rows(
        features.apply_scaler(workspace, make_readings(9.0)).select("an3", "an4"),
        [(4.5, 0.0)],
    )


def test_holdout_rows_affect_metrics_but_not_training(workspace, mostly_damaged):
    store = ModelStore(workspace)
    clean_df = features.usable_rows(mostly_damaged)
    corrupted_df = clean_df.withColumn(
        "an3", F.when(features.is_held_out(), -50.0).otherwise(F.col("an3"))
    )
    runs = [lifecycle.train(store, df, depths=[2]) for df in (clean_df, corrupted_df)]
    assert runs[0].model.scale == runs[1].model.scale
    assert (
        runs[0].model.trees.featureImportances == runs[1].model.trees.featureImportances
    )
    assert runs[0].held_out.accuracy > 0.8 > runs[1].held_out.accuracy
    assert_same_rows(
        workspace.read("model_runs").select("run_id", "model_tag", "accuracy", "f1"),
        [
            (run.run_id, "turbine_gbt", run.held_out.accuracy, run.held_out.f2_0)
            for run in runs
        ],
    )


def test_training_sample_respects_max_rows_with_many_duplicates(spark):
    df = spark.range(9_000).select(F.greatest("id", F.lit(3_000)).alias("value"))
    with features.laid_out_for_fitting(df, keys=(), max_rows=500) as (
        sample_df,
        total_rows,
    ):
        assert (sample_df.count(), total_rows) == (500, 9_000)


def test_lifecycle_evaluates_and_promotes_accurate_model(spark, odd_dir):
    report = lifecycle.model_lifecycle(spark, odd_dir).first()
    assert report.usable_rows == len(
        query_finite_rows(INSPECTED_SQL, CHANNELS, odd_dir)
    )
    assert report.f1 == pytest.approx(
        5 * report.tn / (5 * report.tn + 4 * report.fp + report.fn)
    )
    assert (
        report.promoted
        and report.accuracy >= 0.8
        and 80 <= report.dashboard_accuracy <= 100
    )


def test_model_below_threshold_is_logged_but_not_promoted(workspace, mostly_damaged):
    random_label = F.when(features.hash_uniform("coin") < 0.5, "healthy").otherwise(
        "damaged"
    )
    random_labels_df = mostly_damaged.withColumn("status", random_label)
    report = lifecycle.run_lifecycle(workspace, random_labels_df, depths=[5]).first()
    assert not report.promoted and report.dashboard_accuracy is None
    assert workspace.read("model_runs").count() == 1
    with pytest.raises(LookupError):
        ModelStore(workspace).load()


def test_model_below_threshold_does_not_replace_production_model(
    workspace, mostly_damaged
):
    assert (
        lifecycle.run_lifecycle(workspace, mostly_damaged, depths=[3]).first().promoted
    )
    random_label = F.when(features.hash_uniform("coin") < 0.5, "healthy").otherwise(
        "damaged"
    )
    report_df = lifecycle.run_lifecycle(
        workspace, mostly_damaged.withColumn("status", random_label), [5]
    )
    assert (
        not report_df.first().promoted and workspace.read("model_versions").count() == 1
    )


def test_best_search_model_cannot_be_promoted_as_health_model(
    workspace, mostly_damaged
):
    search.search_models(workspace, mostly_damaged, search.MODEL_FAMILIES[-1:])
    store = ModelStore(workspace)
    (run_id,) = store.runs.read().select("run_id").first()
    with pytest.raises(ValueError, match="no health model"):
        store.promote(run_id)
    assert store.promote(run_id, "searched") == 1 and store.load("searched").stages


def test_challenger_is_promoted_only_if_it_outperforms_champion(
    workspace, mostly_damaged
):
    store = ModelStore(workspace)
    usable_df = features.usable_rows(mostly_damaged)
    lifecycle.deploy(
        store, usable_df.withColumns({"an3": -F.col("an3"), "an5": -F.col("an5")}), 3
    )
    results = [
        retraining.run_champion_challenger(store, mostly_damaged, at(), depth=3)
        for _ in range(2)
    ]
    assert [result.promoted for result in results] == [True, False]
    assert results[0].challenger == results[1].champion
    versions_df = store.versions.read().select("version_no", "stage")
    assert_same_rows(versions_df, [(1, "Archived"), (2, "Production")])
    assert store.runs.read().count() == 3


def test_champion_and_challenger_are_evaluated_on_all_gold_rows_since_cutoff(
    spark, data_dir
):
    labelled_sql = f"""
        SELECT silver.*, status FROM ({SILVER_SQL}) silver ASOF JOIN (
            SELECT id, landed_at, min(status) AS status FROM turbine_status
            WHERE status IS NOT NULL GROUP BY ALL
        ) known ON silver.id = known.id AND ts >= known.landed_at
        WHERE status IN ('healthy', 'damaged')
    """
    gold_pdf = query_finite_rows(labelled_sql, CHANNELS, data_dir)
    test_pdf = gold_pdf[gold_pdf.ts >= retraining.TEST_START]
    report_pdf = (
        retraining.retrain_from_gold(spark, data_dir).toPandas().set_index("model_role")
    )
    assert report_pdf.training_rows["challenger"] == len(gold_pdf) - len(test_pdf)
    assert (
        set(report_pdf.test_rows) == {len(test_pdf)}
        and report_pdf.in_production.sum() == 1
    )
    assert set(report_pdf.damaged_rows) == {(test_pdf.status == "damaged").sum()}
    assert ((report_pdf.tp + report_pdf.tn) / report_pdf.test_rows).min() >= 0.8


def test_training_queries_handle_empty_input(spark, tmp_path):
    for table in ("labelled_readings", "sensor_readings", "turbine_status"):
        source_dir = write_source_file(tmp_path, table, [])
    assert lifecycle.train_health_model(spark, source_dir).isEmpty()
    assert retraining.retrain_from_gold(spark, source_dir).isEmpty()
    assert not lifecycle.model_lifecycle(spark, source_dir).first().promoted


def test_run_without_usable_rows_raises_and_is_logged_as_failed(
    workspace, mostly_damaged
):
    with pytest.raises(ValueError, match="no usable rows"):
        lifecycle.run_lifecycle(workspace, mostly_damaged.where("status IS NULL"))
    assert_same_rows(
        workspace.read("model_runs").select("run_status", "f1"), [("FAILED", None)]
    )


def test_only_one_version_is_in_production(workspace):
    store = ModelStore(workspace)
    assert [store.promote(run_id) for run_id in "ab"] == [1, 2]
    store.transition(1, "Production")
    versions_df = store.versions.read().select("run_id", "stage")
    assert_same_rows(versions_df, [("a", "Production"), ("b", "Archived")])
    assert store.locate() == store.model_folder("a")
    with pytest.raises(LookupError):
        store.transition(3, "Staging")


def test_sql_udf_and_predictions_table_encode_damaged_as_one(
    spark, deployed, mostly_damaged
):
    lifecycle.publish_predictions(deployed, mostly_damaged)
    pdf = spark.sql(
        f"SELECT *, get_turbine_status(struct({', '.join(CHANNELS).upper()})) AS from_sql "
        f"FROM {deployed.name(lifecycle.PREDICTIONS_TABLE)}"
    ).toPandas()
    assert list(pdf.from_sql) == list(pdf.status_forecast)
    assert list(pdf.scored) == list(np.isfinite(pdf[list(CHANNELS)]).all(axis=1))
    outputs = set(zip(pdf.scored, pdf.status_forecast, pdf.forecast_label, strict=True))
    assert outputs == {
        (True, "1.0", "damaged"),
        (True, "0.0", "healthy"),
        (False, None, None),
    }
    assert (pdf.forecast_label == pdf.status)[pdf.scored].mean() >= 0.8


@pytest.mark.parametrize(
    "query", [lifecycle.score_health_table, lifecycle.score_health_sql]
)
def test_scores_every_row_of_training_table(spark, data_dir, usable, query):
    scored_pdf = query(spark, data_dir).toPandas().set_index("row_id")
    assert len(scored_pdf) == read_table(spark, data_dir, "labelled_readings").count()
    labelled_pdf = scored_pdf.loc[usable.row_id]
    assert (
        (labelled_pdf.status_forecast == "1.0") == (labelled_pdf.status == "damaged")
    ).mean() >= 0.8


def test_streaming_forecasts_match_recorded_status(spark, data_dir):
    scored_pdf = scoring.stream_health_scoring(spark, data_dir).toPandas()
    assert len(scored_pdf) == len(query_finite_rows(SILVER_SQL, CHANNELS, data_dir))
    labelled_pdf = scored_pdf[scored_pdf.status.isin(["healthy", "damaged"])]
    assert (labelled_pdf.forecast_label == labelled_pdf.status).mean() >= 0.8


def test_model_search_ranks_families_by_validation_score(spark, odd_dir):
    trials = search.automl_model_search(spark, odd_dir).orderBy("place").toPandas()
    assert set(trials.family) == {family.name for family in search.MODEL_FAMILIES}
    assert trials.validation_f1.is_monotonic_decreasing and list(
        trials.index[trials.chosen]
    ) == [0]
    assert trials.test_accuracy[0] >= 0.8


def test_power_model_outperforms_power_curve_without_target_leakage(
    spark, workspace, data_dir
):
    predictions_df = power_model.power_prediction(spark, data_dir)
    predictions_pdf = predictions_df.toPandas()
    assert np.isfinite(predictions_pdf.predicted_power).all()
    labelled_pdf = predictions_pdf[np.isfinite(predictions_pdf.power)]
    errors = labelled_pdf[["predicted_power", "theoretical_power_curve"]].sub(
        labelled_pdf.power, axis=0
    )
    assert (errors.predicted_power**2).mean() < (
        errors.theoretical_power_curve**2
    ).mean()
    power_df = read_table(spark, data_dir, "power_readings")
    masked_df = power_df.withColumn("power", F.when(F.col("ts") < at(), F.col("power")))
    masked_predictions_df = power_model.publish_power_prediction(workspace, masked_df)
    assert_same_rows(masked_predictions_df.drop("power"), predictions_df.drop("power"))
