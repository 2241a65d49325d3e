"""Three-hour-ahead forecasts of each station's bike count and its probability of being empty.

Both models combine the station's current count with its daily seasonal profile (``rhythm``), that is, its historical
averages at the current and target local hours. A trained model is stored as two warehouse tables, the seasonal
profiles and a few weights, so scoring takes one join and an arithmetic expression.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docklake.functions import clock
from docklake.network import YES
from docklake.parallel import run_in_parallel
from docklake.sources.storage import materialise
from docklake.sources.table import Table, TableSpec
from docklake.sources.warehouse import Warehouse

HORIZON_HOURS = 3
STATION_OUTLOOK = TableSpec(
    "station_outlook",
    "station_code string, target_hour timestamp, earlier_bikes bigint, predicted_bikes double, "
    "empty_probability double",
    key=("station_code", "target_hour"),
    day_of="target_hour",
)

_INTERCEPT = "intercept"
# Floating-point sums across partitions vary slightly between runs. Rounding keeps the weights reproducible.
_WEIGHT_DECIMALS = 6
_RIDGE_PENALTY = 1e-4


class NotTrainedError(RuntimeError):
    """Raised when the warehouse has no weights for the model."""


@dataclass(frozen=True)
class Model:
    """A generalised linear model.

    Attributes:
        name: Prefix of the model's table names.
        family: Spark ML name of the label's distribution family.
        features: SQL expression for each feature, over :func:`aggregate_hourly_bikes` and the seasonal averages.
        label: SQL expression for the label.
        output: Name of the prediction column.
        response: SQL expression that maps the linear predictor, ``score``, to the prediction.
        untrained: Fallback weights used when the training set is empty or its label is constant.
    """

    name: str
    family: str
    features: dict[str, str]
    label: str
    output: str
    response: str
    untrained: dict[str, float]

    @property
    def rhythms(self) -> TableSpec:
        """Table spec for the seasonal profiles: each station's totals per local hour over the training period."""
        totals_type = "struct<hours: bigint, bikes: bigint, empty_hours: bigint>"
        return TableSpec(
            f"{self.name}_rhythms",
            f"station_code string, rhythm map<int, {totals_type}>",
            ("station_code",),
        )

    @property
    def weights(self) -> TableSpec:
        """Table spec for the intercept and feature weights."""
        return TableSpec(
            f"{self.name}_weights", "feature string, weight double", ("feature",)
        )


BIKE_FORECAST = Model(
    name="bike_forecast",
    family="gaussian",
    features={
        name: name for name in ("earlier_bikes", "usual_earlier", "usual_at_target")
    },
    label="actual_bikes",
    output="predicted_bikes",
    response="greatest(score, 0D)",
    untrained={"earlier_bikes": 1.0},
)
# Counts are square-root transformed: going from 0 to 2 bikes matters more than going from 20 to 22.
EMPTY_RISK = Model(
    name="empty_risk",
    family="binomial",
    features={
        "is_empty": "int(earlier_bikes = 0)",
        "root_of_earlier_bikes": "sqrt(earlier_bikes)",
        "root_of_usual_earlier": "sqrt(usual_earlier)",
        "root_of_usual_at_target": "sqrt(usual_at_target)",
        "usually_empty_at_target": "usually_empty_at_target",
    },
    label="int(actual_bikes = 0)",
    output="empty_probability",
    response="1 / (1 + exp(-score))",
    untrained={_INTERCEPT: -3.0, "is_empty": 3.0},
)
MODELS = (BIKE_FORECAST, EMPTY_RISK)


def aggregate_hourly_bikes(snapshots: DataFrame) -> DataFrame:
    """Return each renting station's maximum bike count per UTC hour, as the forecast input ``earlier_bikes``.

    ``actual_bikes`` is the count at the forecast's ``target_hour``, or null if unknown.
    """
    hourly = (
        _filter_valid_snapshots(snapshots)
        .groupBy(
            F.col("stationcode").alias("station_code"),
            clock.periods_since_epoch("ingest_time", clock.ONE_HOUR).alias("hour"),
        )
        .agg(F.max("numbikesavailable").alias("earlier_bikes"))
    )
    horizon_window = (
        Window.partitionBy("station_code")
        .orderBy("hour")
        .rangeBetween(HORIZON_HOURS, HORIZON_HOURS)
    )
    return hourly.select(
        "station_code",
        clock.epoch_hour_to_timestamp(F.col("hour")).alias("earlier_hour"),
        clock.epoch_hour_to_timestamp(F.col("hour") + HORIZON_HOURS).alias(
            "target_hour"
        ),
        F.max("earlier_bikes").over(horizon_window).alias("actual_bikes"),
        "earlier_bikes",
    )


def train(
    warehouse: Warehouse, model: Model, hourly: DataFrame, until: datetime
) -> None:
    """Train the model on the :func:`aggregate_hourly_bikes` rows before ``until``, and store it."""
    cutoff = F.lit(clock.floor_to_hour(until))
    time_zone = warehouse.network.time_zone
    seasonal_profiles = (
        warehouse[model.rhythms]
        .replace(_rhythms(hourly.filter(F.col("earlier_hour") < cutoff), time_zone))
        .read()
    )
    labelled = hourly.filter(
        (F.col("target_hour") < cutoff) & F.isnotnull("actual_bikes")
    )
    weights = _fit(
        model,
        _with_seasonal_features(
            labelled, seasonal_profiles, time_zone, in_training=True
        ),
    )
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    warehouse[model.weights].replace(
        warehouse.spark.tvf.explode(weight_map).toDF("feature", "weight")
    )


def score(warehouse: Warehouse, model: Model, hourly: DataFrame) -> DataFrame:
    """Add the stored model's prediction to each row of :func:`aggregate_hourly_bikes`. ``actual_bikes`` is not used."""
    weights = dict(warehouse[model.weights].read().collect())
    if not weights:
        raise NotTrainedError(f"{model.name} has not been trained in {warehouse.root}")
    terms = {_INTERCEPT: "1", **model.features}
    weighted_sum = sum(
        F.expr(term) * weights.get(name, 0.0) for name, term in terms.items()
    )
    examples = _with_seasonal_features(
        hourly,
        warehouse[model.rhythms].read(),
        warehouse.network.time_zone,
        in_training=False,
    )
    prediction = F.expr(model.response).alias(model.output)
    return examples.withColumn("score", weighted_sum).select(
        *hourly.columns, prediction
    )


def train_missing_models(warehouse: Warehouse, until: datetime) -> None:
    """Train and store any model that is not in the warehouse yet."""
    if missing := [
        model for model in MODELS if not warehouse[model.weights].recover().is_written()
    ]:
        hourly = materialise(aggregate_hourly_bikes(warehouse.as_of(until).snapshots()))
        run_in_parallel(
            warehouse.spark,
            *(partial(train, warehouse, model, hourly, until) for model in missing),
        )


def publish_outlook(warehouse: Warehouse, run_time: datetime | None = None) -> Table:
    """Upsert both models' predictions for the stations ingested so far in the hour of ``run_time``.

    Defaults to the latest hour in which any station has a valid count. Does not train the models.
    """
    run_time = (
        run_time
        or clock.collect_utc_timestamps(
            _filter_valid_snapshots(warehouse.snapshots()), F.max("ingest_time")
        )[0]
        or clock.EPOCH
    )
    rows = aggregate_hourly_bikes(
        warehouse.as_of(run_time).snapshots(since=clock.floor_to_hour(run_time))
    )
    for model in MODELS:
        rows = score(warehouse, model, rows)
    return warehouse[STATION_OUTLOOK].upsert(rows)


def _filter_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(
        f"stationcode IS NOT NULL AND is_renting = '{YES}' AND numbikesavailable >= 0"
    )


def _rhythms(hourly: DataFrame, time_zone: str) -> DataFrame:
    totals_sql = "struct(count(*) AS hours, sum(earlier_bikes) AS bikes, count_if(earlier_bikes = 0) AS empty_hours)"
    return (
        hourly.groupBy(
            "station_code",
            clock.local_hour("earlier_hour", time_zone).alias("local_hour"),
        )
        .agg(F.expr(totals_sql).alias("totals"))
        .groupBy("station_code")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(local_hour, totals))) AS rhythm"
            )
        )
    )


def _with_seasonal_features(
    hourly: DataFrame, seasonal_profiles: DataFrame, time_zone: str, in_training: bool
) -> DataFrame:
    """Add the station's hour-of-day averages, falling back to its current state where it has no history.

    Training rows contribute to the seasonal profile, so they use leave-one-out averages to prevent target leakage.
    """

    def seasonal_mean_sql(
        totals_column: str, field: str, row_value: str, fallback: str
    ) -> str:
        excluded_value, excluded_hours = (row_value, 1) if in_training else (0, 0)
        return f"coalesce(try_divide({totals_column}.{field} - {excluded_value}, {totals_column}.hours - {excluded_hours}), {fallback})"

    totals = {
        prefix: F.try_element_at(
            "rhythm", clock.local_hour(f"{prefix}_hour", time_zone)
        )
        for prefix in ("earlier", "target")
    }
    is_empty = "int(actual_bikes = 0)"
    was_empty = "int(earlier_bikes = 0)"
    return (
        hourly.join(seasonal_profiles, "station_code", "left")
        .withColumns(totals)
        .selectExpr(
            *hourly.columns,
            seasonal_mean_sql("earlier", "bikes", "earlier_bikes", "earlier_bikes")
            + " AS usual_earlier",
            seasonal_mean_sql("target", "bikes", "actual_bikes", "earlier_bikes")
            + " AS usual_at_target",
            seasonal_mean_sql("target", "empty_hours", is_empty, was_empty)
            + " AS usually_empty_at_target",
        )
    )


def _fit(model: Model, examples: DataFrame) -> dict[str, float]:
    """Fit the model on all examples and return its weights. Each solver iteration is one aggregation pass."""
    features = F.array(*(F.expr(sql).cast("double") for sql in model.features.values()))
    training_data = materialise(
        examples.select(
            features.alias("features"),
            F.expr(model.label).cast("double").alias("label"),
        )
    )
    if not training_data.selectExpr("min(label) < max(label)").first()[0]:
        return model.untrained
    estimator = GeneralizedLinearRegression(
        family=model.family, regParam=_RIDGE_PENALTY, tol=1e-3
    )
    fitted = estimator.fit(
        training_data.withColumn("features", array_to_vector(F.col("features")))
    )
    weights = {
        _INTERCEPT: fitted.intercept,
        **dict(zip(model.features, fitted.coefficients.toArray())),
    }
    return {
        name: round(float(weight), _WEIGHT_DECIMALS) for name, weight in weights.items()
    }
