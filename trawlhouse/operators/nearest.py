"""Exact nearest-neighbour search among earlier points, avoiding all-pairs comparisons in dense regions.

Points are first sorted along a Z-order curve and compared with their neighbours on it. This resolves most of them,
as no nearer point can lie elsewhere on the curve. For the rest, the best distance so far bounds the search radius.

For these query points, space is divided into cubes, each summarised by its bounding box and its earliest point. A
query point probes the cubes within its radius. Their earliest points give an upper bound on the distance, which
prunes every cube whose box is farther away. Of the rest, sparse cubes are scanned point by point and dense ones
are subdivided for the next pass, so the work per point does not grow with the density.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from trawlhouse.operators.joins import union_by_name
from trawlhouse.session import runs_on_executors
from trawlhouse.store.scratch import materialize

POINTS_PER_CUBE = 256
CUTS_PER_SIDE = 4
POINTS_PER_TASK = 500_000

# A cube that cannot improve the bound by more than this is pruned, so that the search terminates even
# when very many points nearly coincide.
_TOLERANCE = 1e-10

_AXES = ("x", "y", "z")
_BOX_ENDS = (("min", "low"), ("max", "high"))

# Grid cells per axis of the Z-order curve, chosen so that a Z-order index fits in 63 bits.
_CURVE_CELLS = 2**21

# Lookup table of every 7-bit number with two zero bits inserted between adjacent bits.
_BIT_INTERLEAVE_TABLE = (
    f"array({', '.join(str(int(f'{number:b}', 8)) + 'L' for number in range(128))})"
)


def _length(offset: str) -> str:
    """Return SQL for the Euclidean norm of a vector whose components are ``offset`` formatted with each axis."""
    components = [offset.format(axis) for axis in _AXES]
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"


_DISTANCE = _length("other.{0} - {0}")
_DISTANCE_TO_BOX = _length("greatest(low_{0} - {0}, {0} - high_{0}, 0)")


def nearest_earlier(
    points: DataFrame,
    key: Sequence[str],
    time_column: str,
    max_distance: float,
    points_per_cube: int = POINTS_PER_CUBE,
) -> DataFrame:
    """Return, per ``key``, the Euclidean ``distance`` to the nearest point with a smaller ``time_column``.

    ``points`` has one row per key, with ``x``, ``y`` and ``z``. It is read several times. Points with no
    earlier neighbour within ``max_distance`` are omitted.
    """
    cube_size = 2 * max_distance
    queries = _search_along_curve(
        points.selectExpr(*key, *_AXES, f"{time_column} AS time"),
        max_distance,
        points_per_cube,
    )
    probes = _cubes_within_radius(
        queries.filter("bound IS NOT NULL").drop("distance"), cube_size
    )
    members = points.selectExpr(f"struct(x, y, z, {time_column} AS time) AS other")
    members = members.withColumn("outer_cube", _cube_id(cube_size))
    matches = [queries.filter(col("distance") <= max_distance).select(*key, "distance")]
    while True:
        members = members.withColumn("cube", _cube_id(cube_size))
        visits = materialize(_visit(probes, members, key), "visits")
        candidates = visits.filter(f"gap < bound - {_TOLERANCE}")
        sparse = candidates.filter(col("points") <= points_per_cube).join(
            members, "cube"
        )
        scanned = sparse.filter("other.time < time").withColumn(
            "distance", expr(_DISTANCE)
        )
        matches += [
            df.filter("distance <= bound").select(*key, "distance")
            for df in (visits, scanned)
        ]
        dense = candidates.filter(col("points") > points_per_cube)
        probes = dense.selectExpr(*key, *_AXES, "time", "bound", "cube AS outer_cube")
        if probes.isEmpty():
            break
        dense_members = members.join(dense.select("cube").distinct(), "cube", "semi")
        members = materialize(
            dense_members.selectExpr("other", "cube AS outer_cube"), "members"
        )
        cube_size /= CUTS_PER_SIDE
    nearest = (
        union_by_name(matches).groupBy(*key).agg(F.min("distance").alias("distance"))
    )
    return nearest.filter(col("distance") <= max_distance)


def _search_along_curve(
    points: DataFrame, max_distance: float, block: int
) -> DataFrame:
    """Add the ``distance`` to the nearest earlier point among each point's neighbours in Z-order.

    A point that may have a nearer one elsewhere keeps its coordinates and gets its search radius in ``bound``.
    """
    points = points.filter("time IS NOT NULL")
    count, low, high = points.selectExpr(
        "count(*)", "min(least(x, y, z))", "max(greatest(x, y, z))"
    ).first()
    low, high = (low or 0) - max_distance, (high or 0) + max_distance

    def with_z_index(df: DataFrame, name: str, shift: str) -> DataFrame:
        scaled = {
            f"_{axis}": f"({axis} + {shift} - ({low}D)) * {_CURVE_CELLS / (high - low)}D"
            for axis in _AXES
        }
        cells = {
            cell: expr(f"int(least(greatest({sql}, 0), {_CURVE_CELLS - 1}))")
            for cell, sql in scaled.items()
        }
        bits = [
            f"shiftleft({_BIT_INTERLEAVE_TABLE}[shiftright({cell}, {start_bit}) & 127], {3 * start_bit + axis_index})"
            for axis_index, cell in enumerate(cells)
            for start_bit in (0, 7, 14)
        ]
        return (
            df.withColumns(cells).withColumn(name, expr(" | ".join(bits))).drop(*cells)
        )

    num_tasks = max(
        count // POINTS_PER_TASK, points.sparkSession.sparkContext.defaultParallelism
    )
    z_ordered = (
        with_z_index(points, "place", "0")
        .repartitionByRange(num_tasks, "place")
        .sortWithinPartitions("place")
    )
    schema = f"{z_ordered.schema.toNullable().toDDL()}, distance double, first_place bigint, last_place bigint"
    compared = z_ordered.mapInArrow(partial(_compare_neighbours, block), schema)
    bounded = compared.withColumn(
        "bound", expr(f"least(distance, {max_distance + 2 * _TOLERANCE}D)")
    )
    # Every point in a box has a Z-order index between those of the box's lowest and highest corners.
    radius = f"(bound + {_TOLERANCE})"
    search_boxes = with_z_index(
        with_z_index(bounded, "low_place", f"-{radius}"), "high_place", radius
    )
    flagged = search_boxes.withColumn(
        "unsettled", expr("low_place <= first_place OR high_place >= last_place")
    )
    masked = flagged.withColumns(
        {name: expr(f"if(unsettled, {name}, NULL)") for name in (*_AXES, "bound")}
    )
    return materialize(masked.select(*points.columns, "bound", "distance"), "searchers")


@runs_on_executors
def _compare_neighbours(
    block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each block of sorted points with itself and two blocks on each side, recording the Z-order range."""
    for batch in batches:
        *axes, time, z_index = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in (*_AXES, "time", "place")
        )
        distance = np.empty(len(batch))
        first = np.empty_like(z_index)
        last = np.empty_like(z_index)
        for start in range(0, len(batch), block):
            rows = slice(start, start + block)
            window = slice(max(start - 2 * block, 0), start + 3 * block)
            sq_dist = np.where(time[window] < time[rows, None], 0.0, np.inf)
            for axis in axes:
                offsets = axis[window] - axis[rows, None]
                sq_dist += np.square(offsets, out=offsets)
            distance[rows], first[rows], last[rows] = (
                np.sqrt(sq_dist.min(axis=1)),
                z_index[window][0],
                z_index[window][-1],
            )
        names = [*batch.schema.names, "distance", "first_place", "last_place"]
        yield pa.record_batch(
            [*batch.columns, *map(pa.array, (distance, first, last))], names=names
        )


def _cube_id(cube_size: float) -> Column:
    """Hash a cube's grid coordinates into an id. Collisions are harmless: the cubes are just searched as one."""
    return expr(
        f"xxhash64({', '.join(f'floor(other.{axis} / {cube_size}D)' for axis in _AXES)})"
    )


def _cubes_within_radius(queries: DataFrame, cube_size: float) -> DataFrame:
    probes = queries
    for axis in _AXES:
        cube_range = f"sequence(floor(({axis} - bound) / {cube_size}D), floor(({axis} + bound) / {cube_size}D))"
        probes = probes.selectExpr("*", f"explode({cube_range}) AS cube_{axis}")
    return probes.selectExpr(
        *queries.columns, "xxhash64(cube_x, cube_y, cube_z) AS outer_cube"
    )


def _visit(probes: DataFrame, members: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join query points to the subcubes of the cubes they probe, keeping those that may hold the nearest point."""
    bbox = [
        expr(f"{agg_func}(other.{axis}) AS {prefix}_{axis}")
        for axis in _AXES
        for agg_func, prefix in _BOX_ENDS
    ]
    earliest = expr("min_by(other, other.time) AS other")
    cubes = members.groupBy("outer_cube", "cube").agg(
        F.count("*").alias("points"), earliest, *bbox
    )
    return (
        probes.join(materialize(cubes, "cubes"), "outer_cube")
        .selectExpr("*", f"{_DISTANCE_TO_BOX} AS gap", f"{_DISTANCE} AS distance")
        .filter("other.time < time AND gap <= bound")
        .select(*key, *_AXES, "time", "bound", "cube", "points", "gap", "distance")
        .withColumn(
            "bound", least("bound", F.min("distance").over(Window.partitionBy(*key)))
        )
        .filter("gap <= bound")
    )
