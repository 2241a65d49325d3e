"""Plan bike transfers from stations with a surplus to nearby stations with a deficit.

Within a grid cell, cumulative sums assign consecutive index ranges to surpluses and, separately, to deficits.
Overlapping ranges are matched with a binned range join (an equi-join on small blocks of indices), so no bike is
allocated twice and join fan-out stays low. Any remaining imbalance is retried on a coarser grid. This heuristic keeps
trips short, but is not globally optimal.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docklake.functions import clock, geometry
from docklake.operators.asof import TICK_COLUMN
from docklake.operators.skew import estimate_num_partitions
from docklake.sources.storage import materialise

# Fractions of a station's working docks. It is refilled up to LOW_FILL, and bikes above EVEN_FILL are surplus.
LOW_FILL, EVEN_FILL = 0.25, 0.5
VAN_CAPACITY = 40
MAX_READING_AGE = 2 * clock.ONE_HOUR
# From north to south these cells measure about 430 m to 3.5 km.
CELLS_PER_DEGREE = (256, 128, 64, 32)
# Extra grid offset per level, as a fraction of a cell, so that no boundary separates two neighbours at every level.
GRID_SHIFT = 0.375
_BUCKET_PREFIX_LENGTH = 3
# Skew threshold. For a cell with fewer stations than hash buckets, aggregating by bucket would only add a shuffle.
_CROWD = 16**_BUCKET_PREFIX_LENGTH
_BIKES_PER_BLOCK = 32
_SETTLED_EXPR = "greatest(least(bikes, moved - ahead), 0) AS settled"


def compute_imbalances(
    status_df: DataFrame, max_age: timedelta = MAX_READING_AGE
) -> DataFrame:
    """Compute each station's surplus or deficit from an hourly status with coordinates.

    ``gives`` is true for a surplus, and ``bikes`` is the size of the imbalance. Stations with stale, null or negative
    counts, or with an unknown position, are excluded.
    """
    available_bikes = F.col("numbikesavailable")
    available_docks = F.col("numdocksavailable")
    is_fresh = (
        clock.seconds_between("last_record_time", TICK_COLUMN)
        <= max_age.total_seconds()
    )
    has_position = geometry.is_valid_coordinate(
        "lon", "lat"
    ) & ~geometry.is_placeholder("lon", "lat")
    capacity = available_bikes.cast("double") + available_docks
    surplus = available_bikes - F.ceil(capacity * EVEN_FILL)
    deficit = F.ceil(capacity * LOW_FILL) - available_bikes
    imbalance = F.greatest(surplus, deficit)
    return status_df.filter(
        is_fresh
        & has_position
        & (available_bikes >= 0)
        & (available_docks >= 0)
        & (imbalance > 0)
    ).select(
        TICK_COLUMN,
        "station_code",
        "lon",
        "lat",
        (surplus > 0).alias("gives"),
        imbalance.alias("bikes"),
    )


def moves(
    stations: DataFrame,
    cells_per_degree: Sequence[int] = CELLS_PER_DEGREE,
    van_capacity: int = VAN_CAPACITY,
) -> DataFrame:
    """Match the surpluses and deficits from :func:`compute_imbalances`, independently for each tick.

    Each move has a ``from_code``, ``to_code``, ``bikes`` and ``distance_m``. Moves are not capped in size, and
    ``van_loads`` is the number of trips required.
    """
    stations, block_dfs = materialise(stations), []
    cells = [
        _grid_cell_id(level, resolution)
        for level, resolution in enumerate(cells_per_degree)
    ]
    skewed_cells = _find_skewed_cells(stations, cells)
    num_partitions = estimate_num_partitions(stations)
    for level, cell in enumerate(cells):
        allocated_df = materialise(
            _allocate_bikes(stations, cell, skewed_cells.get(level, []), num_partitions)
        )
        blocks = F.expr(
            f"explode(sequence(ahead div {_BIKES_PER_BLOCK}, (ahead + settled - 1) div {_BIKES_PER_BLOCK}))"
        )
        block_dfs.append(allocated_df.filter("settled > 0").withColumn("block", blocks))
        remaining_df = allocated_df.withColumn(
            "bikes", F.col("bikes") - F.col("settled")
        ).filter("bikes > 0")
        stations = remaining_df.select(stations.columns)
    all_blocks_df = reduce(DataFrame.union, block_dfs)
    join_keys = [TICK_COLUMN, "cell", "block"]
    range_expr = f"""struct(lon, lat, greatest(ahead, block * {_BIKES_PER_BLOCK}) AS start,
                       least(ahead + settled, (block + 1) * {_BIKES_PER_BLOCK}) AS stop)"""
    surplus_df, deficit_df = (
        all_blocks_df.filter(condition).selectExpr(
            *join_keys, f"station_code AS {prefix}_code", f"{range_expr} AS {role}"
        )
        for condition, prefix, role in (
            ("gives", "from", "giver"),
            ("NOT gives", "to", "taker"),
        )
    )
    overlap = F.expr(
        "least(giver.stop, taker.stop) - greatest(giver.start, taker.start)"
    )
    return (
        # Force a sort-merge join: Spark's size estimate ignores the exploded blocks, so a broadcast would be unsafe.
        surplus_df.join(deficit_df.hint("merge"), join_keys)
        .filter(overlap > 0)
        .groupBy(TICK_COLUMN, "from_code", "to_code")
        .agg(
            F.sum(overlap).alias("bikes"),
            F.round(F.max(_haversine_distance_m("giver", "taker"))).alias("distance_m"),
        )
        .withColumn("van_loads", F.ceil(F.col("bikes") / van_capacity))
    )


def _grid_cell_id(level: int, resolution: int) -> Column:
    return F.array(
        F.lit(level),
        *(
            F.floor(F.col(axis) * resolution + level * GRID_SHIFT)
            for axis in ("lon", "lat")
        ),
    )


def _find_skewed_cells(
    stations: DataFrame, cells: Sequence[Column]
) -> dict[int, list[int]]:
    """Return the hashes of the cells with more than ``_CROWD`` stations, keyed by grid level.

    The collected result is small: each level has at most one hash per ``_CROWD`` stations.
    """
    positions_df = stations.select("station_code", "lon", "lat").distinct()
    cell_hashes_df = positions_df.select(
        F.posexplode(F.array(*map(F.xxhash64, cells))).alias("level", "cell")
    )
    skewed_df = (
        cell_hashes_df.groupBy("level", "cell").count().filter(F.col("count") > _CROWD)
    )
    return dict(skewed_df.groupBy("level").agg(F.collect_list("cell")).collect())


def _allocate_bikes(
    stations: DataFrame, cell: Column, skewed_hashes: Sequence[int], tasks: int
) -> DataFrame:
    """Add each station's offset in its cell's cumulative surplus or deficit (``ahead``) and allocation (``settled``).

    Stations are ordered by the MD5 hash of their code.
    """
    if not skewed_hashes:
        return _allocate_small_cells(stations, cell, tasks)
    is_skewed = F.xxhash64(cell).isin(*skewed_hashes)
    skewed_allocations_df = _allocate_skewed_cells(
        stations.filter(is_skewed).withColumn("cell", cell)
    )
    return _allocate_small_cells(stations.filter(~is_skewed), cell, tasks).union(
        skewed_allocations_df
    )


def _preceding_bike_count(window: WindowSpec) -> Column:
    return F.sum("bikes").over(window) - F.col("bikes")


def _transferable_bike_count(cell: WindowSpec) -> Column:
    return F.least(
        *(
            F.sum(F.expr(f"if({condition}, bikes, 0)")).over(cell)
            for condition in ("gives", "NOT gives")
        )
    )


def _allocate_small_cells(stations: DataFrame, cell: Column, tasks: int) -> DataFrame:
    """Allocate bikes in small cells with one shuffle. Co-locating a station's rows for a day improves compression."""
    day = clock.utc_date(TICK_COLUMN)
    partitioned_df = stations.repartition(tasks, cell, day).withColumns(
        {"cell": cell, "day": day}
    )
    window = Window.partitionBy("cell", "day", TICK_COLUMN, "gives").orderBy(
        F.md5("station_code"), "station_code"
    )
    offsets_df = partitioned_df.withColumn("ahead", _preceding_bike_count(window))
    totals_df = offsets_df.withColumn(
        "moved",
        _transferable_bike_count(Window.partitionBy("cell", "day", TICK_COLUMN)),
    )
    return totals_df.selectExpr(*stations.columns, "cell", "ahead", _SETTLED_EXPR)


def _allocate_skewed_cells(stations: DataFrame) -> DataFrame:
    """Allocate bikes with a two-phase cumulative sum over hash-prefix buckets, which scales to cells of any size."""
    cell_keys = [TICK_COLUMN, "cell"]
    allocation_keys = [TICK_COLUMN, "cell", "gives"]
    station_hash = F.md5("station_code")
    bucketed_df = stations.withColumn(
        "stripe", F.substring(station_hash, 1, _BUCKET_PREFIX_LENGTH)
    )
    bucket_totals_df = bucketed_df.groupBy(*allocation_keys, "stripe").agg(
        F.sum("bikes").alias("bikes")
    )
    bucket_offsets_df = bucket_totals_df.select(
        *allocation_keys,
        "stripe",
        _preceding_bike_count(
            Window.partitionBy(*allocation_keys).orderBy("stripe")
        ).alias("ahead"),
        _transferable_bike_count(Window.partitionBy(*cell_keys)).alias("moved"),
    )
    offset_in_bucket = _preceding_bike_count(
        Window.partitionBy(*allocation_keys, "stripe").orderBy(
            station_hash, "station_code"
        )
    )
    return (
        bucketed_df.join(bucket_offsets_df, [*allocation_keys, "stripe"])
        .withColumn("ahead", F.col("ahead") + offset_in_bucket)
        .selectExpr(*stations.columns, "ahead", _SETTLED_EXPR)
    )


def _haversine_distance_m(a: str, b: str) -> Column:
    lat_term, lon_term = (
        f"pow(sin(radians({a}.{axis} - {b}.{axis}) / 2), 2)" for axis in ("lat", "lon")
    )
    half_chord = (
        f"sqrt({lat_term} + cos(radians({a}.lat)) * cos(radians({b}.lat)) * {lon_term})"
    )
    return 2 * geometry.EARTH_RADIUS_M * F.expr(f"asin(least({half_chord}, 1))")
