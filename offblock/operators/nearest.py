"""Exact nearest-neighbour join on the latitude/longitude plane, without a cross join.

Sites are indexed in grids of increasing cell size. Each point is first compared with one representative site
from each nearby cell of every grid, giving an upper bound on the distance to its nearest site. It is then
compared with all sites in the few cells covering that radius, in the grid whose cell size fits the radius.
Both steps are equi-joins on grid cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cell widths in degrees. For indexing, coordinates are clamped to half the largest width, so all cells of the
# coarsest grid are adjacent and every point gets an upper bound, however remote it is.
_CELL_WIDTHS = tuple(4.0**power for power in range(-3, 6))
_EXTENT = _CELL_WIDTHS[-1] / 2
_EXPLODE_WIDTHS_SQL = (
    f"explode(array({', '.join(f'{width}D' for width in _CELL_WIDTHS)}))"
)
_CELL_KEYS = ["_width", "_row", "_column"]

_SQUARED_DISTANCE = (
    "(latitude - _y) * (latitude - _y) + (longitude - _x) * (longitude - _x)"
)

# Pads the search radius so that floating-point rounding cannot exclude a site on the boundary.
_TOLERANCE = 1e-9


def _cell_index_expr(coordinate: str) -> str:
    return f"floor(least(greatest({coordinate}, -{_EXTENT}D), {_EXTENT}D) / _width)"


def _explode_nearby_cells(points: DataFrame, radius: str) -> DataFrame:
    """Return one row per cell of width ``_width`` that intersects the bounding box of ``radius`` around each point."""
    for index, coordinate in (("_row", "latitude"), ("_column", "longitude")):
        low = _cell_index_expr(f"{coordinate} - {radius}")
        high = _cell_index_expr(f"{coordinate} + {radius}")
        points = points.selectExpr(
            "*", f"explode_outer(sequence({low}, {high})) AS {index}"
        )
    return points


def nearest_join(points: DataFrame, sites: DataFrame, site_id: str) -> DataFrame:
    """Add the ``site_id`` of the nearest site and its ``distance`` in degrees to each distinct point.

    Both inputs must have ``latitude`` and ``longitude``. Ties go to the smallest ID. The new columns are
    null if the point is missing a coordinate or no site has both coordinates.
    """
    indexed_sites = (
        sites.selectExpr("latitude AS _y", "longitude AS _x", site_id)
        .filter("_y IS NOT NULL AND _x IS NOT NULL")
        .withColumn("_width", F.expr(_EXPLODE_WIDTHS_SQL))
        .selectExpr(
            "*",
            f"{_cell_index_expr('_y')} AS _row",
            f"{_cell_index_expr('_x')} AS _column",
        )
    )
    representatives = indexed_sites.groupBy(*_CELL_KEYS).agg(
        F.expr("min(_y) AS _y"), F.expr("min_by(_x, _y) AS _x")
    )

    width_cases = " ".join(
        f"WHEN _radius <= {2 * width}D THEN {width}D" for width in _CELL_WIDTHS[:-1]
    )
    points_with_radius = (
        _explode_nearby_cells(
            points.withColumn("_width", F.expr(_EXPLODE_WIDTHS_SQL)), "_width"
        )
        .join(representatives, _CELL_KEYS, "left")
        .groupBy(*points.columns)
        .agg(
            F.expr(
                f"sqrt(min({_SQUARED_DISTANCE})) * {1 + _TOLERANCE}D + {_TOLERANCE}D AS _radius"
            )
        )
        .withColumn(
            "_width",
            F.expr(
                f"CASE {width_cases} WHEN _radius IS NOT NULL THEN {_CELL_WIDTHS[-1]}D END"
            ),
        )
    )
    candidate = (
        f"IF(_y IS NULL, NULL, struct({_SQUARED_DISTANCE} AS squared, {site_id}))"
    )
    return (
        _explode_nearby_cells(points_with_radius, "_radius")
        .join(indexed_sites, _CELL_KEYS, "left")
        .groupBy(*points.columns)
        .agg(F.expr(f"min({candidate}) AS _nearest"))
        .selectExpr(
            *points.columns, f"_nearest.{site_id}", "sqrt(_nearest.squared) AS distance"
        )
    )
