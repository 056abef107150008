"""Exact neighbour counts and nearest-neighbour distances, without a cross join of stations.

Targets are indexed in a hierarchical grid of cubic cells in Earth-centred (ECEF) coordinates.
Each station probes only the few cells that intersect its search radius. A dense cell is never
exploded into its targets: it is counted in full, pruned, or replaced by its child cells. A city
with a third of all stations therefore costs a few more iterations rather than a quadratic join.

Stations and targets both have the columns ``stop_id, lat, lon``.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    rint,
    sequence,
    struct,
    when,
)

from railtide.functions.geodesy import (
    to_ecef,
    geodesic_lower_bound,
    geodesic_upper_bound,
    geodesic_km,
)
from railtide.operators.lookup import Lookup, join_lookups
from railtide.operators.ordering import get_last_n_rows
from railtide.sources.workspace import checkpoint

_AXES = ("x", "y", "z")
_STATION_COLUMNS = ("stop_id", "lat", "lon", *_AXES)

# The level 0 cell contains the whole Earth, and each level divides the edge length by four.
# Positions within a micrometre are merged, so no cell at the last level can be dense.
_ROOT_CELL_SIZE_KM = 16384.0
_MAX_LEVEL = 22
_MICROMETRES_PER_KM = 1e9

# A cell with more distinct positions than this is dense (flagged in the "crowded" column).
_CELL_CAPACITY = 128


def count_within_radius(
    stations_df: DataFrame,
    targets_df: DataFrame,
    radius_km: float,
    capacity: int = _CELL_CAPACITY,
) -> DataFrame:
    """Count the targets within ``radius_km`` of each station.

    Returns ``stop_id, neighbours``. Stations missing from the result have no neighbours.
    """
    level = max(
        (n for n in range(_MAX_LEVEL) if _ROOT_CELL_SIZE_KM / 4**n >= 2 * radius_km),
        default=0,
    )
    grid = _Grid(targets_df, level, capacity)

    def prune_cells(candidate_cells_df: DataFrame) -> DataFrame:
        intersecting_df = candidate_cells_df.filter(
            geodesic_lower_bound(_min_distance_to_bbox()) <= radius_km
        )
        return intersecting_df.withColumn(
            "settled", geodesic_upper_bound(_max_distance_to_bbox()) <= radius_km
        )

    cells_df = grid.search(
        _explode_covering_cells(
            _with_ecef_coordinates(stations_df), f"{float(radius_km)}D", str(level)
        ),
        prune_cells,
    )
    members_df = cells_df.selectExpr(
        "*", "explode_outer(IF(settled, NULL, members)) AS target"
    )
    chord_distance = expr(_chord_distance_sql("target"))
    neighbour_count = (
        when(col("settled"), col("weight"))
        .when(geodesic_lower_bound(chord_distance) > radius_km, 0)
        .when(geodesic_upper_bound(chord_distance) <= radius_km, col("target.weight"))
        .when(_distance_to_target() <= radius_km, col("target.weight"))
        .otherwise(0)
    )
    partial_counts_df = members_df.select(
        "stop_id", neighbour_count.alias("neighbours")
    )
    return partial_counts_df.groupBy("stop_id").agg(
        F.sum("neighbours").alias("neighbours")
    )


def compute_nearest_distance(
    stations_df: DataFrame, targets_df: DataFrame, capacity: int = _CELL_CAPACITY
) -> DataFrame:
    """Compute each station's distance to its nearest target, with no radius limit.

    Returns ``stop_id, distance_km``. The result is empty if there are no targets.
    """
    grid = _Grid(targets_df, 0, capacity)

    def with_search_radius(df: DataFrame) -> DataFrame:
        """Add ``reach``, the current upper bound on each station's nearest-target distance."""
        min_chord_sql = (
            f"array_min(transform(members, target -> {_chord_distance_sql('target')}))"
        )
        chords_df = df.withColumn(
            "chord", expr(f"coalesce({min_chord_sql}, {_chord_distance_sql('sample')})")
        )
        min_chord_df = chords_df.withColumn(
            "chord", F.min("chord").over(Window.partitionBy("stop_id"))
        )
        return min_chord_df.withColumn("reach", geodesic_upper_bound(col("chord")))

    def prune_cells(candidate_cells_df: DataFrame) -> DataFrame:
        is_within_radius = geodesic_lower_bound(_min_distance_to_bbox()) <= col("reach")
        return (
            with_search_radius(candidate_cells_df)
            .filter(is_within_radius)
            .withColumn("settled", lit(False))
        )

    # Any target in a cell containing the station gives an upper bound on the search radius.
    sample_lookup = grid.cells.on("cell", sample="sample")
    bounded_df = (
        join_lookups(
            grid.file(_with_ecef_coordinates(stations_df)), sample_lookup, how="inner"
        )
        .groupBy(*_STATION_COLUMNS)
        .agg(
            F.min(geodesic_upper_bound(expr(_chord_distance_sql("sample")))).alias(
                "reach"
            )
        )
    )
    level_sql = f"greatest(0, least({grid.last_level}, int(log(4, {_ROOT_CELL_SIZE_KM / 2}D / reach))))"
    cells_df = grid.search(
        _explode_covering_cells(bounded_df, "reach", level_sql), prune_cells
    )

    members_df = cells_df.select(
        *_STATION_COLUMNS, "reach", explode("members").alias("target")
    )
    candidates_df = members_df.filter(
        geodesic_lower_bound(expr(_chord_distance_sql("target"))) <= col("reach")
    )
    distances_df = candidates_df.select(
        "stop_id", _distance_to_target().alias("distance_km")
    )
    return distances_df.groupBy("stop_id").agg(
        F.min("distance_km").alias("distance_km")
    )


class _Grid:
    """Spatial index of non-empty cells, from ``first_level`` to the first level with no dense cell.

    Each cell stores the count (``weight``) and bounding box of its targets, one ``sample``
    target, its ``children`` and, unless it is dense, its ``members``.
    """

    def __init__(self, targets_df: DataFrame, first_level: int, capacity: int):
        snapped_coords = {
            a: rint(col(a) * _MICROMETRES_PER_KM) / _MICROMETRES_PER_KM for a in _AXES
        }
        positions_df = checkpoint(
            _with_ecef_coordinates(targets_df)
            .withColumns(snapped_coords)
            .groupBy(*_AXES)
            .agg(F.min(struct("lat", "lon")).alias("at"), count("*").alias("weight"))
            .select(*_AXES, "at.*", "weight")
        )
        self.first_level = first_level
        self.last_level = _MAX_LEVEL
        cell_counts_df = self.file(positions_df).groupBy("cell").count()
        max_dense_level = (
            cell_counts_df.filter(col("count") > capacity)
            .agg(F.max("cell.level"))
            .first()[0]
        )
        self.last_level = (
            first_level if max_dense_level is None else max_dense_level + 1
        )

        indexed_df = self.file(
            positions_df.withColumn("target", struct(*positions_df.columns))
        )
        cell_stats_df = indexed_df.groupBy("cell").agg(
            (count("*") > capacity).alias("crowded"),
            F.sum("weight").alias("weight"),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
            F.min("target").alias("sample"),
            collect_set(_get_containing_cell("cell.level + 1")).alias("children"),
        )
        # The limit only truncates dense cells, whose member lists are not used.
        member_lists_df = (
            get_last_n_rows(indexed_df, ["cell"], _AXES, capacity, rank="place")
            .groupBy("cell")
            .agg(collect_list("target").alias("members"))
        )
        members = when(~col("crowded"), col("members"))
        cells_df = cell_stats_df.join(member_lists_df, "cell").withColumn(
            "members", members
        )
        self.cells = Lookup.of(cells_df, "cell")

    def file(self, points_df: DataFrame) -> DataFrame:
        """Return one row per point and level, with the ``cell`` that contains the point."""
        levels = explode(sequence(lit(self.first_level), lit(self.last_level)))
        cell = _get_containing_cell("level").alias("cell")
        return points_df.withColumn("level", levels).select(*points_df.columns, cell)

    def search(
        self, probes_df: DataFrame, prune_cells: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Descend from the station-cell pairs in ``probes_df`` to ``settled`` or non-dense cells.

        ``prune_cells`` drops the cells that cannot affect a station's result, and flags as
        ``settled`` those that need no further refinement.
        """
        resolved_dfs = []
        is_unresolved = col("crowded") & ~col("settled")
        for level in range(self.first_level, self.last_level + 1):
            candidate_cells_df = prune_cells(
                join_lookups(probes_df, self.cells, how="inner")
            )
            if level < self.last_level:
                candidate_cells_df = checkpoint(candidate_cells_df)
            resolved_dfs.append(candidate_cells_df.filter(~is_unresolved))
            probes_df = candidate_cells_df.filter(is_unresolved).select(
                *_STATION_COLUMNS, explode("children").alias("cell")
            )
            if level == self.last_level or probes_df.isEmpty():
                break
        return reduce(DataFrame.unionByName, resolved_dfs)


def _with_ecef_coordinates(points_df: DataFrame) -> DataFrame:
    return points_df.select("stop_id", "lat", "lon").withColumns(to_ecef("lat", "lon"))


def _grid_index_sql(coordinate: str, level: str) -> str:
    return f"floor(({coordinate} + {_ROOT_CELL_SIZE_KM / 2}D) * pow(4, {level}) / {_ROOT_CELL_SIZE_KM}D)"


def _build_cell_key(level: str, indices: list[str]) -> Column:
    fields = ", ".join(
        f"'{axis}', {index}" for axis, index in zip(_AXES, indices, strict=True)
    )
    return expr(f"named_struct('level', {level}, {fields})")


def _get_containing_cell(level: str) -> Column:
    return _build_cell_key(level, [_grid_index_sql(axis, level) for axis in _AXES])


def _explode_covering_cells(
    stations_df: DataFrame, radius: str, level: str
) -> DataFrame:
    """Return one row per station and cell at ``level`` that may be within ``radius`` of it."""
    index_exprs = [
        f"explode(sequence({_grid_index_sql(f'{a} - {radius}', level)}, {_grid_index_sql(f'{a} + {radius}', level)}))"
        f" AS step_{a}"
        for a in _AXES
    ]
    cell = _build_cell_key(level, [f"step_{axis}" for axis in _AXES])
    return stations_df.selectExpr("*", *index_exprs).select(
        *_STATION_COLUMNS, cell.alias("cell")
    )


def _euclidean_norm_sql(template: str) -> str:
    sum_of_squares = " + ".join(f"pow({template.format(a=axis)}, 2)" for axis in _AXES)
    return f"sqrt({sum_of_squares})"


def _chord_distance_sql(target_col: str) -> str:
    """Return SQL for the straight-line distance from the station to the struct ``target_col``."""
    return _euclidean_norm_sql("{a} - " + target_col + ".{a}")


def _min_distance_to_bbox() -> Column:
    return expr(_euclidean_norm_sql("greatest(low_{a} - {a}, {a} - high_{a}, 0D)"))


def _max_distance_to_bbox() -> Column:
    return expr(_euclidean_norm_sql("greatest({a} - low_{a}, high_{a} - {a})"))


def _distance_to_target() -> Column:
    return geodesic_km("lat", "lon", "target.lat", "target.lon")
