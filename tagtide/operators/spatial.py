"""Point-in-box spatial joins implemented as equi-joins on grid cells.

Bounding boxes range from districts to continents, so there are several grid resolutions. A box is
indexed by the cells it overlaps in the finest grid where it spans only a few; a point looks up its
cell in every grid. A point is therefore joined to each nearby box once, and to no distant ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tagtide.operators.distribution import broadcast_if_small
from tagtide.operators.filters import Box, in_box

_FINEST_CELL_DEGREES = 0.125
_GRID_RATIO = 8
_NUM_GRIDS = 4
_CELLS_PER_AXIS = 4096


def _cell_index(degrees: Column, grid: Column) -> Column:
    # Clamping preserves ordering, so out-of-range coordinates still join to their boxes.
    offset = least(greatest(degrees, lit(-180.0)), lit(180.0)) + 180
    return floor(offset / (_FINEST_CELL_DEGREES * F.pow(lit(_GRID_RATIO), grid)))


def _cell(grid: Column, x: Column, y: Column) -> Column:
    return (grid * _CELLS_PER_AXIS + x) * _CELLS_PER_AXIS + y


def point_cells() -> list[Column]:
    """Return the cell ID of ``lon`` and ``lat`` in each grid; null if either is missing."""
    lon, lat = col("lon"), col("lat")
    has_coords = lon.isNotNull() & lat.isNotNull()
    grids = map(lit, range(_NUM_GRIDS))
    return [
        when(has_coords, _cell(grid, _cell_index(lon, grid), _cell_index(lat, grid)))
        for grid in grids
    ]


def with_box_cells(boxes: DataFrame) -> DataFrame:
    """Explode each ``box`` to one row per overlapping ``cell``, at most 81; drop empty boxes."""
    box, grid = col("box"), col("_grid")
    extent = greatest(box.east - box.west, box.north - box.south)
    candidate_grids = [
        when(extent <= _FINEST_CELL_DEGREES * _GRID_RATIO ** (level + 1), level)
        for level in range(_NUM_GRIDS - 1)
    ]
    return (
        boxes.filter((box.west <= box.east) & (box.south <= box.north))
        .withColumn("_grid", coalesce(*candidate_grids, lit(_NUM_GRIDS - 1)))
        .withColumn(
            "_x",
            explode(sequence(_cell_index(box.west, grid), _cell_index(box.east, grid))),
        )
        .withColumn(
            "_y",
            explode(
                sequence(_cell_index(box.south, grid), _cell_index(box.north, grid))
            ),
        )
        .select(*boxes.columns, _cell(grid, col("_x"), col("_y")).alias("cell"))
    )


class AreaIndex:
    """A spatial index of named bounding boxes, built once and reused across tables or batches."""

    def __init__(self, areas: DataFrame):
        boxes = areas.select("area_id", struct(*Box._fields).alias("box"))
        self._cells = broadcast_if_small(with_box_cells(boxes))

    def locate(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and area that contains it, with the ``area_id``."""
        return (
            posts.dropna(subset=["lon", "lat"])
            .withColumn("cell", explode(array(*point_cells())))
            .join(self._cells, "cell")
            .filter(in_box(col("box")))
            .select("area_id", *posts.columns)
        )
