"""Hotspot detection: k-means over post coordinates, with a bounding box for each cluster."""

import logging
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    col,
    count,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    zeroifnull,
)

from tagtide.models.centres import search_centres
from tagtide.operators.filters import Box, filter_bbox
from tagtide.storage.workspace import IterationCheckpointer, materialize

_log = logging.getLogger(__name__)

_WORLD_BOX = Box(-180.0, -90.0, 180.0, 90.0)
_AXES = ("lon", "lat")
_CELLS_PER_DEVIATION = 32
_STEPS_PER_EXTENT = 1024
_MAX_ITERATIONS = 500


class _Centre(NamedTuple):
    lon: float
    lat: float


def _weighted_mean(axis: str) -> Column:
    # Clamp to correct floating-point error, so the mean of a single point is exactly that point.
    mean = F.sum(col(axis) * col("count")) / F.sum("count")
    return least(greatest(mean, F.min(axis)), F.max(axis))


def _nearest_centre(centres: list[_Centre]) -> Column:
    """Return ``(distance, hotspot, centre_lon, centre_lat)`` for a point's nearest centre."""

    def build_candidate(hotspot_id: int, centre: _Centre) -> Column:
        delta_lon = col("lon") - centre.lon
        delta_lat = col("lat") - centre.lat
        return struct(
            (delta_lon * delta_lon + delta_lat * delta_lat).alias("distance"),
            lit(hotspot_id).alias("hotspot"),
            lit(centre.lon).alias("centre_lon"),
            lit(centre.lat).alias("centre_lat"),
        )

    return array_min(
        array(*(build_candidate(*item) for item in enumerate(sorted(centres), 1)))
    )


def _init_centres(
    points: DataFrame, k: int, target_ratio: float, seed: int
) -> tuple[list[_Centre], float]:
    """Return initial centres fitted to a histogram of the points, and the total sum of squares.

    Cells widen with distance from the mean, so even a trillion points yield under a million cells
    and an outlier does not reduce resolution elsewhere. The search iterates on the histogram only.
    """
    total_count, *mean = points.agg(F.sum("count"), *map(_weighted_mean, _AXES)).first()
    offsets = [col(axis) - lit(axis_mean) for axis, axis_mean in zip(_AXES, mean)]
    total_ss = points.agg(F.sum(sum(o * o for o in offsets) * col("count"))).first()[0]
    if not total_ss:
        return [_Centre(*(axis_mean or 0.0 for axis_mean in mean))], 0.0
    stddev = math.sqrt(total_ss / total_count)
    cell_key = array(
        *(floor(asinh(o / stddev) * _CELLS_PER_DEVIATION) for o in offsets)
    )
    histogram = points.groupBy(cell_key).agg(
        F.sum("count"), *map(_weighted_mean, _AXES)
    )
    cells = np.array([row[1:] for row in sorted(histogram.collect())])
    weights, cell_means = cells[:, 0], cells[:, 1:]
    within_cell_ss = total_ss - weights @ ((cell_means - mean) ** 2).sum(axis=1)
    centres = search_centres(
        cell_means, weights, k, target_ratio * total_ss - within_cell_ss, seed
    )
    return [_Centre(*centre) for centre in centres.tolist()], total_ss


def find_hotspots(
    posts: DataFrame, k: int = 20, target_ratio: float = 0.03, seed: int = 1
) -> DataFrame:
    """Cluster posts into ``k`` hotspots, numbered from west to east.

    With fewer than ``k`` distinct locations, each location is a hotspot. The search runs until the
    within-cluster sum of squares is at most ``target_ratio`` times the total sum of squares, or
    stops improving, in which case a warning is logged. Centres are refined on all points until
    each is within 0.36 degrees of its cluster mean. Missing centres and those of empty clusters
    are reseeded at the farthest points.
    """
    points = materialize(filter_bbox(posts, _WORLD_BOX).groupBy(*_AXES).count())
    extent = zeroifnull(greatest(*(F.max(axis) - F.min(axis) for axis in _AXES)))
    num_points, tolerance = points.agg(count("*"), extent / _STEPS_PER_EXTENT).first()
    num_clusters = min(k, num_points)
    cost = math.inf
    checkpointer = IterationCheckpointer(posts.sparkSession)
    centres, total_ss = _init_centres(points, k, target_ratio, seed)
    for _ in range(_MAX_ITERATIONS):
        assignments = points.select("*", inline(array(_nearest_centre(centres))))
        hotspots = checkpointer.save(
            assignments.groupBy("hotspot", "centre_lon", "centre_lat").agg(
                F.sum("count").alias("point_count"),
                F.min("lon").alias("west"),
                F.min("lat").alias("south"),
                F.max("lon").alias("east"),
                F.max("lat").alias("north"),
                struct(*map(_weighted_mean, _AXES)).alias("mean"),
                F.sum(col("distance") * col("count")).alias("cost"),
            )
        )
        clusters = hotspots.take(k)
        shifts = (
            math.dist(row.mean, (row.centre_lon, row.centre_lat)) for row in clusters
        )
        previous_cost = cost
        cost = sum(row.cost for row in clusters)
        has_converged = len(clusters) == num_clusters and all(
            shift <= tolerance for shift in shifts
        )
        if has_converged and (
            cost <= target_ratio * total_ss or cost >= 0.9999 * previous_cost
        ):
            if cost > target_ratio * total_ss:
                _log.warning(
                    "no %d centres were found that leave only %g of the spread",
                    k,
                    target_ratio,
                )
            return hotspots.drop("mean", "cost")
        farthest_points = assignments.orderBy(desc("distance"), "lon", "lat").take(
            num_clusters - len(clusters)
        )
        centres = [_Centre(*row.mean) for row in clusters]
        centres += [_Centre(point.lon, point.lat) for point in farthest_points]
    raise RuntimeError(f"the hotspots did not settle to within {tolerance} degrees")
