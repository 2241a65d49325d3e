import numpy as np
import pytest
from pyspark.sql import functions as F

from docklake.learning import backtest, outlook, station_types
from docklake.queries import learning
from docklake.queries.inputs import create_warehouse
from docklake.queries.period import TRAINING_END
from docklake.queries.sql import sql_time
from docklake.sources import schemas
from tests.support import (
    assert_same_rows,
    at,
    copy_warehouse,
    counts,
    list_data_files,
    query_duckdb,
    make_dataframe,
    collect_records,
    rows,
    make_snapshot,
)

HOURLY_SQL = """
    hourly AS (
        SELECT stationcode, date_trunc('hour', ingest_time) AS hour, max(numbikesavailable) AS bikes
        FROM station_snapshots WHERE stationcode IS NOT NULL AND is_renting = 'OUI' AND numbikesavailable >= 0
        GROUP BY ALL)"""
HELD_OUT_SQL = f"""
    WITH {HOURLY_SQL}
    SELECT stationcode, target.hour, target.bikes AS actual, earlier.bikes
    FROM hourly target JOIN hourly earlier USING (stationcode)
    WHERE target.hour = earlier.hour + INTERVAL 3 HOUR AND target.hour >= {sql_time(TRAINING_END)}"""
PROFILES_SQL = """
    SELECT stationcode, list(fill ORDER BY hour) FROM (
        SELECT stationcode, hour(timezone('Europe/Paris', ingest_time)) AS hour,
               avg(numbikesavailable / capacity) AS fill
        FROM station_snapshots
        WHERE stationcode IS NOT NULL AND is_installed = 'OUI'
          AND capacity > 0 AND numbikesavailable BETWEEN 0 AND capacity
        GROUP BY ALL)
    GROUP BY ALL HAVING count(*) = 24"""


def columns(df, *names):
    table = df.select(*names).toArrow()
    return [table[name].to_numpy() for name in names]


def held_out(scored_df):
    return scored_df.select(
        "station_code", "target_hour", "actual_bikes", "earlier_bikes"
    )


@pytest.fixture(scope="module")
def forecast(spark, sample_dir):
    warehouse = create_warehouse(spark, sample_dir)
    return warehouse, backtest.backtest_forecast(warehouse, TRAINING_END)


def test_forecast_beats_persistence_baseline_on_holdout(forecast, sample_dir):
    warehouse, scored_df = forecast
    assert_same_rows(held_out(scored_df), query_duckdb(sample_dir, HELD_OUT_SQL))
    actual, baseline, predicted = columns(
        scored_df, "actual_bikes", "earlier_bikes", "predicted_bikes"
    )
    rmse, baseline_rmse = (
        float(np.sqrt(np.mean((y_pred - actual) ** 2)))
        for y_pred in (predicted, baseline)
    )
    assert predicted.min() >= 0 and rmse <= 0.85 * baseline_rmse
    assert_same_rows(
        warehouse[backtest.FORECAST_QUALITY].read(),
        [(len(actual), rmse, baseline_rmse)],
    )


def test_future_rows_do_not_leak_into_model_or_forecast(forecast, warehouse):
    full_warehouse, backtest_df = forecast
    warehouse.history = (
        full_warehouse.snapshots()
        .filter(F.col("ingest_time") < F.lit(TRAINING_END))
        .repartition(3)
    )
    hourly_df = outlook.aggregate_hourly_bikes(warehouse.snapshots())
    outlook.train(warehouse, outlook.BIKE_FORECAST, hourly_df, TRAINING_END)
    scored_df = outlook.score(warehouse, outlook.BIKE_FORECAST, hourly_df)
    compare_cols = ["station_code", "target_hour", "predicted_bikes"]
    expected = rows(
        backtest_df.filter(F.col("earlier_hour") < F.lit(TRAINING_END)).select(
            *compare_cols
        )
    )
    assert expected and set(expected) <= set(rows(scored_df.select(*compare_cols)))


def test_stored_model_scores_unseen_station(spark, forecast, warehouse):
    hourly_df = outlook.aggregate_hourly_bikes(
        make_dataframe(spark, [make_snapshot("unseen", bikes=12)], schemas.SNAPSHOTS)
    )
    scored_df = outlook.score(forecast[0], outlook.BIKE_FORECAST, hourly_df)
    assert rows(scored_df.select("target_hour", "predicted_bikes")) == [
        (at("30 11:00"), pytest.approx(12, abs=1))
    ]
    with pytest.raises(outlook.NotTrainedError):
        outlook.score(warehouse, outlook.BIKE_FORECAST, hourly_df)


def test_risk_model_meets_auc_threshold_and_beats_base_rate_on_holdout(
    spark, sample_dir
):
    warehouse = create_warehouse(spark, sample_dir)
    actual, risk = columns(
        backtest.backtest_empty_risk(warehouse, TRAINING_END),
        "actual_bikes",
        "empty_probability",
    )
    was_empty = actual == 0
    sql = f"WITH {HOURLY_SQL} SELECT avg((bikes = 0)::INT) FROM hourly WHERE hour < {sql_time(TRAINING_END)}"
    ((base_rate,),) = rows(query_duckdb(sample_dir, sql))
    roc_auc = np.mean((1 + np.sign(risk[was_empty][:, None] - risk[~was_empty])) / 2)
    brier_score, baseline_brier_score = (
        np.mean((y_pred - was_empty) ** 2) for y_pred in (risk, base_rate)
    )
    assert (
        0 <= risk.min()
        and risk.max() <= 1
        and roc_auc >= 0.8
        and brier_score < baseline_brier_score
    )
    reported = rows(warehouse[backtest.RISK_QUALITY].read())
    assert reported == [
        pytest.approx(
            (len(actual), roc_auc, brier_score, baseline_brier_score), rel=1e-9
        )
    ]


def test_roc_auc_distinguishes_nearly_equal_probabilities(spark):
    risks = [(0, 0.5 + 1e-9), (3, 0.5), (0, 1e-20), (3, 1e-20), (3, 0.0)]
    metrics_df = backtest.compute_risk_metrics(
        make_dataframe(spark, risks, "actual_bikes bigint, empty_probability double"),
        make_dataframe(spark, [], outlook.EMPTY_RISK.rhythms.schema),
    )
    assert metrics_df.first().roc_auc == (3 + 1.5) / 6


def test_outlook_matches_backtest_for_latest_hour_without_retraining(
    forecast, tmp_path
):
    backtest_warehouse, backtest_df = forecast
    warehouse = copy_warehouse(backtest_warehouse, tmp_path)
    warehouse.history = backtest_warehouse.history.filter(
        F.col("ingest_time") < F.lit(at("29 13:00"))
    )
    weight_files = list_data_files(warehouse[outlook.BIKE_FORECAST.weights])
    outlook.train_missing_models(warehouse, TRAINING_END)
    outlook_df = (
        outlook.publish_outlook(warehouse)
        .read()
        .filter("empty_probability BETWEEN 0 AND 1")
    )
    compare_cols = ["station_code", "target_hour", "earlier_bikes", "predicted_bikes"]
    expected = rows(
        backtest_df.filter(F.col("earlier_hour") == F.lit(at("29 12:00"))).select(
            *compare_cols
        )
    )
    assert expected and set(expected) <= set(rows(outlook_df.select(*compare_cols)))
    assert list_data_files(warehouse[outlook.BIKE_FORECAST.weights]) == weight_files


def test_station_outlook_includes_every_station_in_latest_hour(spark, awkward_dir):
    sql = f"""
        WITH {HOURLY_SQL}
        SELECT stationcode, hour, hour + INTERVAL 3 HOUR, bikes FROM hourly QUALIFY hour = max(hour) OVER ()"""
    scored_df = learning.station_outlook(spark, awkward_dir).dropna()
    assert_same_rows(
        scored_df.drop("predicted_bikes", "empty_probability"),
        query_duckdb(awkward_dir, sql),
    )


def test_scores_all_edge_case_rows(spark, awkward_dir):
    expected = rows(query_duckdb(awkward_dir, HELD_OUT_SQL))
    forecasts_df = learning.availability_forecast(spark, awkward_dir).filter(
        "predicted_bikes >= 0"
    )
    assert_same_rows(held_out(forecasts_df), expected)
    risks_df = learning.empty_station_risk(spark, awkward_dir).filter(
        "empty_probability BETWEEN 0 AND 1"
    )
    outcomes = [
        (code, hour, earlier, actual == 0) for code, hour, actual, earlier in expected
    ]
    assert_same_rows(risks_df.drop("empty_probability"), outcomes)


def test_forecast_falls_back_to_persistence_without_training_data(spark, warehouse):
    warehouse.history = make_dataframe(
        spark,
        [make_snapshot(bikes=4), make_snapshot(loaded="30 11:59", bikes=9)],
        schemas.SNAPSHOTS,
    )
    scored_df = backtest.backtest_forecast(warehouse, TRAINING_END)
    assert rows(scored_df.select("actual_bikes", "predicted_bikes")) == [(9, 4.0)]


def test_station_clusters_explain_most_variance_and_are_deterministic(
    spark, larger_sample_dir
):
    profiles = dict(rows(query_duckdb(larger_sample_dir, PROFILES_SQL)))
    warehouse = create_warehouse(spark, larger_sample_dir)
    stations = collect_records(station_types.cluster_stations(warehouse))
    assert sorted(station["station_code"] for station in stations) == sorted(profiles)
    points = np.array([profiles[station["station_code"]] for station in stations])
    cluster_ids, distances, mean_fills = (
        np.array([station[name] for station in stations])
        for name in ("cluster_id", "distance", "mean_fill")
    )
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[cluster_ids], axis=1)
    )
    assert mean_fills == pytest.approx(points.mean(axis=1))
    assert (distances**2).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    assert np.array(
        [row[2] for row in rows(warehouse[station_types.STATION_TYPES].read())]
    ) == pytest.approx(centroids)

    warehouse.history = warehouse.history.repartition(5)
    rerun_df = station_types.cluster_stations(warehouse).select(
        "station_code", "cluster_id"
    )
    assert_same_rows(
        rerun_df,
        [(station["station_code"], station["cluster_id"]) for station in stations],
    )


@pytest.mark.parametrize(
    ("levels", "sizes"),
    [([0] * 9 + [1, 2, 1000], [1, 1, 1, 9]), ([3, 3, 8], [1, 2]), ([], [])],
)
def test_uses_as_many_clusters_as_distinct_profiles_allow(
    spark, warehouse, levels, sizes
):
    snapshots = [
        make_snapshot(str(code), f"29 {hour:02}:05", bikes, capacity=1000)
        for code, bikes in enumerate(levels)
        for hour in range(24)
    ]
    warehouse.history = make_dataframe(
        spark, [*snapshots, make_snapshot("one hour only")], schemas.SNAPSHOTS
    )
    assert (
        sorted(counts(station_types.cluster_stations(warehouse), "cluster_id").values())
        == sizes
    )
