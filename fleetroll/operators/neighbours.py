"""Neighbour searches that avoid all-pairs comparisons within a group."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    cbrt,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    nth_value,
    ntile,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
)

from fleetroll.operators.aggregates import count_occurrences
from fleetroll.operators.batching import ensure_parallelism
from fleetroll.operators.joins import join_on
from fleetroll.operators.ordered import RangePartitionedWindow
from fleetroll.workspace import materialize

_AXES = ("x", "y", "z")
_CANDIDATES_PER_CELL = 64


def sorted_neighbourhood_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    candidate_value: Column,
    is_query: Column,
    block_size: int,
) -> DataFrame:
    """Pair each ``is_query`` row with the ``candidate_value`` of nearby rows in its group, as ``neighbour``.

    Candidates are rows with a non-null ``candidate_value``. They are sorted by ``order`` and split into blocks
    of ``block_size``. Each query row is paired with its own block and the two adjacent blocks.
    """
    windowed = (
        RangePartitionedWindow.of(df, keys, order)
        .nearby("_nearby", "_passed", candidate_value, 2 * block_size)
        .rows
    )
    pairs = windowed.where(is_query).select(
        "*", inline("_nearby").alias("_number", "neighbour")
    )
    block_offset = floor((col("_number") - 1) / block_size) - floor(
        col("_passed") / block_size
    )
    return pairs.where(F.abs(block_offset) <= 1).drop("_nearby", "_passed", "_number")


def find_nearest_neighbours(
    points: DataFrame, keys: Sequence[str], count: int, resolution: float
) -> DataFrame:
    """Find the exact k-nearest neighbours among rows (keys, id, x, y, z, is_candidate) with unique ids.

    Each non-candidate row is a query point and gets up to ``count`` nearest candidates from its group,
    as (id, neighbour_rank, neighbour_id, distance). ``resolution`` is the quantization step for coordinates
    when assigning candidates to cells; it does not affect the result.
    """
    rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour_id")
    )
    pairs = find_candidate_neighbours(points, keys, count, resolution)
    ranked = pairs.where(col("distance") <= col("radius")).withColumn(
        "neighbour_rank", rank
    )
    return ranked.where(col("neighbour_rank") <= count).select(
        "id", "neighbour_rank", "neighbour_id", "distance"
    )


def find_candidate_neighbours(
    points: DataFrame, keys: Sequence[str], count: int, resolution: float
) -> DataFrame:
    """Return the candidate pairs (id, neighbour_id, distance, radius) for :func:`find_nearest_neighbours`.

    Each group's candidates are partitioned along x, then y, then z, giving a three-level bounding box tree
    regardless of group size. Each query point takes an initial search radius from a nearby leaf cell, and then
    visits only the few boxes within that radius.
    """
    points = materialize(points)
    # Among candidates with identical coordinates, only the first `count` by id can be nearest neighbours.
    duplicate_rank = row_number().over(Window.partitionBy(*keys, *_AXES).orderBy("id"))
    eligible = (
        points.where("is_candidate")
        .withColumn("twin", duplicate_rank)
        .where(col("twin") <= count)
    )
    cell_size = max(_CANDIDATES_PER_CELL, 2 * count)
    candidates = _assign_cells(
        materialize(eligible.select(*keys, "id", *_AXES)), keys, cell_size, resolution
    )
    levels = _build_bounding_boxes(candidates, keys)

    queries = ensure_parallelism(points.where("NOT is_candidate")).select(
        *keys, "id", *_AXES, lit(0).cast("bigint").alias("box")
    )
    queries = _with_initial_radius(queries, levels, candidates, keys, count)
    for boxes in levels:
        queries = _descend(queries, boxes, keys, count)
    octants = join_on(queries, _split_into_octants(candidates, keys), [*keys, "box"])
    within_radius = octants.where(
        _distance_to_box(col("low"), col("high")) <= col("radius")
    )
    return within_radius.withColumn("neighbour", explode("members")).select(
        "id",
        col("neighbour.id").alias("neighbour_id"),
        _distance_to_point(col("neighbour")).alias("distance"),
        "radius",
    )


def _assign_cells(
    candidates: DataFrame, keys: Sequence[str], cell_size: int, resolution: float
) -> DataFrame:
    """Add each candidate's leaf cell as ``box``, and the ``fan_out`` of its group's tree. Cells are evenly filled."""
    num_cells = ceil(col("size") / cell_size)
    group_sizes = count_occurrences(
        candidates.select(*keys, lit(0).cast("bigint").alias("box")), "size"
    )
    tree_shapes = materialize(group_sizes.withColumn("fan_out", ceil(cbrt(num_cells))))
    assigned = join_on(
        candidates.withColumn("box", lit(0).cast("bigint")), tree_shapes, [*keys, "box"]
    )
    for level in range(len(_AXES)):
        grid_coords = array(
            *(floor(col(axis) / resolution) for axis in _AXES[level:] + _AXES[:level])
        )
        ordered = RangePartitionedWindow.of(
            assigned.withColumn("steps", grid_coords), keys, ["box", "steps", "id"]
        ).numbered("place")
        cell_id = floor((col("place") - 1) / col("size") * num_cells)
        box_id = floor(cell_id / F.pow("fan_out", len(_AXES) - 1 - level))
        assigned = materialize(
            ordered.rows.withColumn("box", box_id).drop("steps", "place")
        )
    return assigned


def _build_bounding_boxes(
    candidates: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Return the bounding boxes of each tree level, top down, with their id in ``child`` and parent id in ``box``.

    ``low`` and ``high`` are a box's corners, and ``shown`` holds the candidate on each of its six faces.
    """
    bounds = {"low": min_by, "high": max_by}
    faces = {
        f"{bound}_{axis}": (agg_func, axis)
        for bound, agg_func in bounds.items()
        for axis in _AXES
    }
    extreme_points = [
        agg_func(face, col(face)[axis]).alias(face)
        for face, (agg_func, axis) in faces.items()
    ]
    corners = [
        struct(*(col(f"{bound}_{axis}")[axis].alias(axis) for axis in _AXES)).alias(
            bound
        )
        for bound in bounds
    ]
    boxes = candidates.withColumns(dict.fromkeys(faces, struct(*_AXES)))
    levels = []
    for _ in _AXES:
        with_parent = boxes.withColumns(
            {"child": col("box"), "box": floor(col("box") / col("fan_out"))}
        )
        boxes = materialize(
            with_parent.groupBy(*keys, "fan_out", "box", "child").agg(*extreme_points)
        )
        levels.insert(
            0,
            boxes.select(*keys, "box", "child", *corners, array(*faces).alias("shown")),
        )
    return levels


def _split_into_octants(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bisect each cell along every axis, so a query whose radius barely overlaps it checks only a few ``members``."""
    partition_cols = [*keys, "box"]
    for axis in _AXES:
        half = ntile(2).over(Window.partitionBy(*partition_cols).orderBy(axis, "id"))
        candidates = candidates.withColumn(f"half_{axis}", half)
        partition_cols = [*partition_cols, f"half_{axis}"]
    return candidates.groupBy(*partition_cols).agg(
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        collect_list(struct("id", *_AXES)).alias("members"),
    )


def _with_initial_radius(
    queries: DataFrame,
    levels: Sequence[DataFrame],
    candidates: DataFrame,
    keys: Sequence[str],
    count: int,
) -> DataFrame:
    """Follow the nearest box at each level to a leaf cell, and add the ``radius`` covering ``count`` of its candidates."""

    def sort_key(box: Column) -> Column:
        return struct(
            _distance_to_box(box["low"], box["high"]).alias("gap"),
            box["child"].alias("box"),
        )

    nearest_child = array_min(transform("children", sort_key))["box"]
    for boxes in levels:
        children = boxes.groupBy(*keys, "box").agg(
            collect_list(struct("child", "low", "high")).alias("children")
        )
        queries = (
            join_on(queries, children, [*keys, "box"])
            .withColumn("box", nearest_child)
            .drop("children")
        )
    cells = candidates.groupBy(*keys, "box").agg(
        collect_list(struct(*_AXES)).alias("members")
    )
    radius = coalesce(
        get(sort_array(transform("members", _distance_to_point)), count - 1),
        lit(math.inf),
    )
    with_members = join_on(queries, cells, [*keys, "box"])
    return with_members.withColumns(
        {"radius": radius, "box": lit(0).cast("bigint")}
    ).drop("members")


def _descend(
    queries: DataFrame, boxes: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Descend one tree level, keeping the child boxes within each query's search radius.

    Each box contributes the distance to its nearest face point, and the ``count``-th smallest distance tightens
    the radius. Even a query far from a dense cluster therefore visits only the boxes on the cluster's near side.
    """
    box_distance = _distance_to_box(col("low"), col("high"))
    face_point_distance = least(
        *(_distance_to_point(col("shown")[face]) for face in range(2 * len(_AXES)))
    )
    within_radius = join_on(queries, boxes, [*keys, "box"]).where(
        box_distance <= col("radius")
    )
    with_distances = within_radius.withColumns(
        {"near": box_distance, "shown": face_point_distance, "box": col("child")}
    )
    distance_window = Window.partitionBy("id").orderBy("shown")
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tightened = with_distances.withColumn(
        "radius", least("radius", nth_value("shown", count).over(full_window))
    )
    return tightened.where(col("near") <= col("radius")).select(*queries.columns)


def _distance_to_point(point: Column) -> Column:
    return _length(col(axis) - point[axis] for axis in _AXES)


def _distance_to_box(low: Column, high: Column) -> Column:
    return _length(
        greatest(low[axis] - col(axis), col(axis) - high[axis], lit(0.0))
        for axis in _AXES
    )


def _length(deltas: Iterable[Column]) -> Column:
    return sqrt(sum(delta**2 for delta in deltas))
