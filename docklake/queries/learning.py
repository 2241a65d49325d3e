"""Queries that train machine learning models and return their predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docklake.learning import backtest, outlook, station_types
from docklake.queries import period
from docklake.queries.inputs import create_warehouse


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a four-cluster model of daily occupancy profiles, and return each station's cluster."""
    return station_types.cluster_stations(create_warehouse(spark, data_dir))


def availability_forecast(
    spark: SparkSession, data_dir: str, split_time: datetime = period.TRAINING_END
) -> DataFrame:
    """Train the three-hour bike forecast on data before ``split_time`` and backtest it on the rest."""
    forecasts = backtest.backtest_forecast(
        create_warehouse(spark, data_dir), split_time
    )
    return forecasts.select(
        "station_code",
        "target_hour",
        "actual_bikes",
        "earlier_bikes",
        "predicted_bikes",
    )


def empty_station_risk(
    spark: SparkSession, data_dir: str, split_time: datetime = period.TRAINING_END
) -> DataFrame:
    """Train the three-hour empty-station classifier on data before ``split_time`` and backtest it on the rest."""
    return backtest.backtest_empty_risk(
        create_warehouse(spark, data_dir), split_time
    ).selectExpr(
        "station_code",
        "target_hour",
        "earlier_bikes",
        "actual_bikes = 0 AS was_empty",
        "empty_probability",
    )


def station_outlook(
    spark: SparkSession, data_dir: str, split_time: datetime = period.TRAINING_END
) -> DataFrame:
    """Use saved models to predict each station's bikes and risk of being empty three hours after the latest hour."""
    warehouse = create_warehouse(spark, data_dir)
    outlook.train_missing_models(warehouse, split_time)
    return (
        outlook.publish_outlook(warehouse)
        .read()
        .selectExpr(
            "station_code",
            f"timestamp_seconds(unix_seconds(target_hour) - {outlook.HORIZON_HOURS} * 3600) AS as_of_hour",
            "target_hour",
            "earlier_bikes AS current_bikes",
            "predicted_bikes",
            "empty_probability",
        )
    )
