"""Which watch boxes contain each position: a range (point-in-rectangle) join.

Two plans, chosen by the number of boxes:

* Few boxes (the usual case, a handful of areas of interest): the boxes are
  checked to be at most inline_limit rows, then written into the plan as one
  comparison per box, and every position is tested in a single code-generated
  projection. No join, no shuffle; the positions keep their partitioning.
* Many boxes: every grid cell of cell_degrees gets one row with the boxes that reach
  into it, and each position is joined to its own cell only, where the exact test picks
  among the cell's boxes. The cells are broadcast when few enough after a count, else
  both sides are shuffled, where adaptive execution splits a cell holding a large share
  of the positions, such as a port. Positions are neither multiplied nor regrouped.

Either way each position appears once, with box_ids ascending; positions inside
no box are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vesselflow.functions.geo import inside, normalize_boxes
from vesselflow.operators.evaluation import with_computed
from vesselflow.operators.sizing import DEFAULT_BROADCAST_ROWS, fits

DEFAULT_INLINE_LIMIT = 64
DEFAULT_CELL_DEGREES = 1.0


def boxes_containing(
    positions: DataFrame,
    boxes: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    inline_limit: int = DEFAULT_INLINE_LIMIT,
    cell_degrees: float = DEFAULT_CELL_DEGREES,
) -> DataFrame:
    """positions with box_ids (ARRAY<BIGINT>, ascending), keeping only rows inside
    at least one box. boxes has box_id and two corners (corner1_lat, corner1_lon,
    corner2_lat, corner2_lon) in any order."""
    normalized = normalize_boxes(boxes)
    if fits(normalized, inline_limit):
        return _inline_boxes(positions, normalized, lat, lon)
    return _grid_join(positions, normalized, lat, lon, cell_degrees)


def _inline_boxes(positions: DataFrame, normalized: DataFrame, lat: str, lon: str) -> DataFrame:
    # The box set was counted by the caller, so collecting it is bounded. Each box
    # becomes one code-generated comparison; ids are listed in ascending order.
    rows = normalized.orderBy("box_id").collect()
    p_lat, p_lon = F.col(lat), F.col(lon)
    tests = [
        F.when(
            inside(p_lat, p_lon, r["min_lat"], r["max_lat"], r["min_lon"], r["max_lon"]),
            F.lit(r["box_id"]).cast("bigint"),
        )
        for r in rows
    ]
    ids = F.array_compact(F.array(*tests)) if tests else F.array().cast(T.ArrayType(T.LongType()))
    matched = with_computed(positions, {"box_ids": ids})
    return matched.where(F.size("box_ids") > 0)


def _grid_join(
    positions: DataFrame, normalized: DataFrame, lat: str, lon: str, cell_degrees: float
) -> DataFrame:
    step = float(cell_degrees)
    in_cells = normalized.select(
        F.struct("box_id", "min_lat", "max_lat", "min_lon", "max_lon").alias("box"),
        F.explode(F.sequence(F.floor(F.col("min_lat") / step), F.floor(F.col("max_lat") / step))).alias("_cell_lat"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("box.min_lon") / step), F.floor(F.col("box.max_lon") / step))).alias("_cell_lon"),
    )
    cells = in_cells.groupBy("_cell_lat", "_cell_lon").agg(F.array_sort(F.collect_list("box")).alias("_boxes"))
    if fits(in_cells, DEFAULT_BROADCAST_ROWS):
        cells = F.broadcast(cells)
    p_lat, p_lon = F.col(lat), F.col(lon)
    finite = (F.abs(p_lat) < F.lit(float("inf"))) & (F.abs(p_lon) < F.lit(float("inf")))
    located = positions.where(finite).withColumns(
        {"_cell_lat": F.floor(p_lat / step), "_cell_lon": F.floor(p_lon / step)}
    )
    around = F.filter("_boxes", lambda b: inside(p_lat, p_lon, b["min_lat"], b["max_lat"], b["min_lon"], b["max_lon"]))
    matched = with_computed(
        located.join(cells, ["_cell_lat", "_cell_lon"]), {"box_ids": F.transform(around, lambda b: b["box_id"].cast("bigint"))}
    )
    return matched.where(F.size("box_ids") > 0).select(*positions.columns, "box_ids")


def within_boxes(positions: DataFrame, boxes: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """The positions inside at least one watch box, each once, columns unchanged."""
    return boxes_containing(positions, boxes, lat, lon).drop("box_ids")
