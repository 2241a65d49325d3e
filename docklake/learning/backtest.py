"""Backtesting: train a model on historical data, evaluate it on a time-based holdout, and store the metrics."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklake.learning import outlook
from docklake.sources.storage import materialise
from docklake.sources.table import Table, TableSpec
from docklake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FORECAST_QUALITY = TableSpec(
    "bike_forecast_quality", "forecasts bigint, rmse double, no_change_rmse double"
)
RISK_QUALITY = TableSpec(
    "empty_risk_quality",
    "forecasts bigint, roc_auc double, brier_score double, constant_brier_score double",
)
_HOLDOUT_SCHEMA = "station_code string, earlier_hour timestamp, target_hour timestamp, actual_bikes bigint, earlier_bikes bigint"
# Probabilities are ranked within log-scale buckets. There are at most 30,001 buckets, regardless of the row count.
_PROBABILITY_BUCKET_SQL = "floor(1000 * greatest(log(empty_probability), -30))"


def backtest_forecast(warehouse: Warehouse, split_time: datetime) -> DataFrame:
    """Train the bike forecast on data before ``split_time``, store it and its metrics, and return holdout forecasts."""
    forecasts = _train_and_predict_holdout(warehouse, outlook.BIKE_FORECAST, split_time)
    _log_metrics(
        warehouse[FORECAST_QUALITY].replace(compute_forecast_metrics(forecasts))
    )
    return forecasts


def backtest_empty_risk(warehouse: Warehouse, split_time: datetime) -> DataFrame:
    """Train the risk model on data before ``split_time``, store it and its metrics, and return holdout predictions."""
    predictions = _train_and_predict_holdout(warehouse, outlook.EMPTY_RISK, split_time)
    _log_metrics(
        warehouse[RISK_QUALITY].replace(
            compute_risk_metrics(
                predictions, warehouse[outlook.EMPTY_RISK.rhythms].read()
            )
        )
    )
    return predictions


def compute_forecast_metrics(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecasts and of a naive no-change baseline."""
    return forecasts.selectExpr(
        "count(*) AS forecasts",
        "sqrt(avg(pow(predicted_bikes - actual_bikes, 2))) AS rmse",
        "sqrt(avg(pow(earlier_bikes - actual_bikes, 2))) AS no_change_rmse",
    )


def compute_risk_metrics(
    predictions: DataFrame, seasonal_profiles: DataFrame
) -> DataFrame:
    """Compute the ROC AUC, the Brier score, and the baseline Brier score of predicting the training base rate."""
    base_rate = (
        seasonal_profiles.select(F.inline(F.map_values("rhythm")))
        .selectExpr("sum(empty_hours) / sum(hours)")
        .scalar()
    )
    per_probability = (
        predictions.withColumns(
            {"outcome": F.expr("int(actual_bikes = 0)"), "usual_risk": base_rate}
        )
        .groupBy("empty_probability")
        .agg(
            F.expr("count_if(outcome = 1) AS empty"),
            F.expr("count_if(outcome = 0) AS stocked"),
            F.expr("sum(pow(empty_probability - outcome, 2)) AS error"),
            F.expr("sum(pow(usual_risk - outcome, 2)) AS constant_error"),
        )
    )
    # Rank-based AUC: a positive (empty station) outranks the lower-scored negatives in its own bucket and all
    # negatives in lower buckets. Ties count as half.
    negatives_below = (
        F.sum("stocked").over(Window.partitionBy("band").orderBy("empty_probability"))
        - F.col("stocked") / 2
    )
    ranked = per_probability.withColumn(
        "band", F.expr(_PROBABILITY_BUCKET_SQL)
    ).withColumn("wins", F.col("empty") * negatives_below)
    sum_columns = ("empty", "stocked", "wins", "error", "constant_error")
    buckets = ranked.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    return buckets.withColumn(
        "below", F.sum("stocked").over(Window.orderBy("band")) - F.col("stocked")
    ).selectExpr(
        "coalesce(sum(empty + stocked), 0) AS forecasts",
        "try_divide(sum(wins + double(empty) * below), double(sum(empty)) * sum(stocked)) AS roc_auc",
        "sum(error) / sum(empty + stocked) AS brier_score",
        "sum(constant_error) / sum(empty + stocked) AS constant_brier_score",
    )


def _train_and_predict_holdout(
    warehouse: Warehouse, model: outlook.Model, split_time: datetime
) -> DataFrame:
    """Train and store the model, then store and return its predictions for labelled hours from ``split_time`` on."""
    hourly = materialise(outlook.aggregate_hourly_bikes(warehouse.snapshots()))
    outlook.train(warehouse, model, hourly, split_time)
    holdout = hourly.filter(
        (F.col("target_hour") >= F.lit(split_time)) & F.isnotnull("actual_bikes")
    )
    holdout_spec = TableSpec(
        f"{model.name}_trials",
        f"{_HOLDOUT_SCHEMA}, {model.output} double",
        ("station_code", "target_hour"),
    )
    return (
        warehouse[holdout_spec].replace(outlook.score(warehouse, model, holdout)).read()
    )


def _log_metrics(metrics_table: Table) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s: %s", metrics_table.spec.name, metrics_table.read().first().asDict()
        )
