"""Single-pass approximate statistics over the raw table, with memory use independent of table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docklake.functions import clock
from docklake.network import YES

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
HOT_KEY_MIN_SHARE = 0.02

# Merge the scan tasks' partial sketches in two stages, so that no single task receives thousands of them.
_MERGE_TASKS = 256
_COVERAGE_SKETCH_COLUMNS = {
    "stations": ["stationcode"],
    "files": ["file_name"],
    "reports": ["stationcode", "duedate"],
}


def _hash_columns(columns: Sequence[str]) -> Column:
    """Hash the columns, returning null if any is null.

    Sketch inputs are hashed because sketches support few data types and ignore empty strings.
    """
    not_null_expr = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return F.when(F.expr(not_null_expr), F.xxhash64(*columns))


def _build_sketches(
    rows: DataFrame, keys: Sequence[str], sketch_cols: dict[str, Sequence[str]]
) -> DataFrame:
    """Compute each group's ``row_count`` and a HyperLogLog sketch of each named column combination.

    ``<name>_rows`` counts the rows added to a sketch, which are those with no nulls in its columns.
    """
    # Compute the hashes first. Inside the aggregate they would run in interpreted mode and take twice as long.
    hashes = [
        _hash_columns(columns).alias(name) for name, columns in sketch_cols.items()
    ]
    hashed_df = rows.select(
        *keys, (F.spark_partition_id() % _MERGE_TASKS).alias("_part"), *hashes
    )
    partial_sketches_df = hashed_df.groupBy(*keys, "_part").agg(
        F.expr("count(*) AS row_count"),
        *(F.expr(f"count({name}) AS {name}_rows") for name in sketch_cols),
        *(
            F.expr(f"hll_sketch_agg({name}, {SKETCH_BITS}) AS {name}")
            for name in sketch_cols
        ),
    )
    return partial_sketches_df.groupBy(*keys).agg(
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        *(
            F.expr(f"coalesce(sum({name}_rows), 0) AS {name}_rows")
            for name in sketch_cols
        ),
        *(F.expr(f"hll_union_agg({name}) AS {name}") for name in sketch_cols),
    )


def _estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate a sketch's distinct count. The self-union makes the estimate independent of insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def coverage_sketches(snapshots: DataFrame) -> DataFrame:
    """Compute the row count and sketches of distinct stations, files and reports per UTC ingest date."""
    dated_df = snapshots.withColumn("ingest_date", clock.utc_date("ingest_time"))
    return _build_sketches(dated_df, ["ingest_date"], _COVERAGE_SKETCH_COLUMNS).select(
        "ingest_date", "row_count", *_COVERAGE_SKETCH_COLUMNS
    )


def estimate_coverage(sketches_df: DataFrame) -> DataFrame:
    """Estimate the distinct counts for each day in ``sketches_df``, plus an ``all`` row covering every day."""
    agg_exprs = [
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        *(
            _estimate_distinct_count(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in _COVERAGE_SKETCH_COLUMNS
        ),
    ]
    daily_df = sketches_df.groupBy(F.expr("string(ingest_date) AS period_name")).agg(
        *agg_exprs
    )
    return daily_df.union(sketches_df.agg(F.lit("all"), *agg_exprs))


def _compute_quantiles(
    rows: DataFrame,
    keys: Sequence[Column],
    value_col: str,
    percentiles: Sequence[int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each group's row count, ``extra_aggs`` and approximate percentiles of ``value_col`` from one sketch."""
    estimates = F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    percentile_cols = {
        f"{value_col}_p{percentile}": F.get("_estimates", index)
        for index, percentile in enumerate(percentiles)
    }
    summary_df = rows.groupBy(*keys).agg(
        F.count("*").alias("row_count"), *extra_aggs, estimates.alias("_estimates")
    )
    return summary_df.withColumns(percentile_cols).drop("_estimates")


def with_fill_ratio(snapshots: DataFrame) -> DataFrame:
    """Filter to installed stations with a valid bike count and add ``fill``, the ratio of bikes to capacity."""
    is_valid = f"is_installed = '{YES}' AND capacity > 0 AND numbikesavailable BETWEEN 0 AND capacity"
    return snapshots.filter(is_valid).withColumn(
        "fill", F.expr("numbikesavailable / capacity")
    )


def fill_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 station fill ratio per commune and UTC hour of the day."""
    fill_df = with_fill_ratio(
        snapshots.filter("nom_arrondissement_communes IS NOT NULL")
    )
    keys = [
        F.col("nom_arrondissement_communes").alias("commune"),
        clock.utc_hour("ingest_time").alias("utc_hour"),
    ]
    return _compute_quantiles(fill_df, keys, "fill", (10, 50, 90))


def report_lag(snapshots: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 lag from report time to ingest time, in seconds, per UTC day."""
    lag_df = snapshots.filter("duedate IS NOT NULL").withColumn(
        "lag", clock.seconds_between("duedate", "ingest_time")
    )
    late_count = F.count_if(F.col("lag") > clock.ONE_HOUR.total_seconds()).alias(
        "over_one_hour"
    )
    return _compute_quantiles(
        lag_df,
        [clock.utc_date("ingest_time").alias("ingest_date")],
        "lag",
        (50, 90, 99),
        late_count,
    )


def find_frequent_station_codes(
    snapshots: DataFrame, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find the station codes that account for at least ``min_share`` of the rows with a non-null code.

    There are hundreds of rows per code, so exact counts shuffle no more data than a sketch would.
    """
    counts_df = (
        snapshots.filter("stationcode IS NOT NULL")
        .groupBy(F.col("stationcode").alias("station_code"))
        .count()
    )
    return counts_df.select(
        "station_code",
        F.col("count").alias("approx_rows"),
        counts_df.agg(F.sum("count")).scalar().alias("total_rows"),
    ).filter(f"approx_rows >= {min_share} * total_rows")


def column_profile(rows: DataFrame) -> DataFrame:
    """Compute each column's null count and approximate distinct count in one scan. Structs are profiled by field."""
    column_names = []
    for field in rows.schema:
        is_struct = isinstance(field.dataType, StructType)
        column_names += (
            [f"{field.name}.{subfield}" for subfield in field.dataType.names]
            if is_struct
            else [field.name]
        )
    column_by_sketch = {
        f"sketch_{index}": name for index, name in enumerate(column_names)
    }
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            "row_count",
            F.expr(f"row_count - {sketch}_rows AS null_count"),
            _estimate_distinct_count(sketch).alias("approx_distinct"),
        )
        for sketch, name in column_by_sketch.items()
    )
    sketches_df = _build_sketches(
        rows, [], {sketch: [name] for sketch, name in column_by_sketch.items()}
    )
    return sketches_df.select(F.inline(F.array(*profiles)))
