"""Point-in-polygon lookup, implemented as an equi-join of points and polygon edges on latitude band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BANDS_PER_DEGREE = 8

# The ray crosses an edge if exactly one endpoint is strictly north of the point and the edge passes strictly to
# the east of the point.
_RAY_CROSSES_EDGE_SQL = """
    (_a.latitude > latitude) != (_b.latitude > latitude)
    AND longitude < _a.longitude
        + try_divide((_b.longitude - _a.longitude) * (latitude - _a.latitude), _b.latitude - _a.latitude)
"""


def _latitude_band_expr(latitude: str) -> str:
    return f"floor(least(greatest({latitude}, -90D), 90D) * {_BANDS_PER_DEGREE})"


def join_containing_polygon(
    points: DataFrame, polygons: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Add the ``labels`` of the containing polygon to each distinct point, or nulls if there is none.

    Points have ``latitude`` and ``longitude``; polygons have ``polygon_id`` and a closed ``ring`` of such
    pairs. Containment uses ray casting: a point is inside if an eastward ray crosses an odd number of edges.
    Where polygons overlap, the smallest ID wins. Each point is tested only against edges in its latitude band.
    """
    edges = (
        polygons.selectExpr(
            "polygon_id",
            *labels,
            "inline(arrays_zip(ring, slice(ring, 2, size(ring)))) AS (_a, _b)",
        )
        .filter("_a.latitude != _b.latitude")
        .selectExpr(
            "*",
            f"explode(sequence({_latitude_band_expr('_a.latitude')}, {_latitude_band_expr('_b.latitude')})) AS _band",
        )
    )
    containing_polygon = (
        f"IF(_crossings % 2 = 1, struct(polygon_id, {', '.join(labels)}), NULL)"
    )
    return (
        points.join(
            edges,
            F.expr(
                f"_band = {_latitude_band_expr('latitude')} AND {_RAY_CROSSES_EDGE_SQL}"
            ),
            "left",
        )
        .groupBy(*points.columns, "polygon_id", *labels)
        .agg(F.expr("count(polygon_id) AS _crossings"))
        .groupBy(*points.columns)
        .agg(F.expr(f"min({containing_polygon}) AS _holder"))
        .selectExpr(*points.columns, *[f"_holder.{label}" for label in labels])
    )
