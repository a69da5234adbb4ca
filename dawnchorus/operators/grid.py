"""Validate the sampling grid and find the squares that cover a point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dawnchorus.functions import geometry
from dawnchorus.functions.values import typed_literal
from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.sizing import distinct_values
from dawnchorus.sources.scratch import stage

STATUS_OK = "ok"
# Upper bound on the number of binary exponents of a double.
_MAX_BUCKET_SIZES = 2048


def with_status(squares: DataFrame) -> DataFrame:
    """Add each square's validation ``status``: no_geometry, bad_ring, repeated_number or ok."""
    min_ids = squares.groupBy("numnat").agg(F.min("id").alias("_owner"))
    status = (
        F.when(F.isnull("geom") | (F.size("geom") == 0), "no_geometry")
        .when(~F.forall("geom", geometry.is_ring), "bad_ring")
        .when(F.col("_owner") < F.col("id"), "repeated_number")
        .otherwise(STATUS_OK)
    )
    return lookup_join(squares, min_ids, "numnat").select(
        *squares.columns, status.alias("status")
    )


def find_covering_squares(points: DataFrame, squares: DataFrame) -> DataFrame:
    """Return one row per point (``geom``) and ``numnat`` of a valid square that covers it.

    Each polygon is indexed by the buckets its bounding box intersects, at a grid level whose
    buckets are about its own size, so a polygon of any size needs only a few buckets. Each point
    probes one bucket per level in use, and only the polygons in those buckets are tested.
    """

    def bucket_index(coordinate: str) -> Column:
        return F.floor(F.col(coordinate) / F.pow(2, "level"))

    bbox = geometry.bounds(F.flatten("polygon"))
    polygons = squares.selectExpr("numnat", "geom AS polygon").withColumns(bbox)
    extent = F.expr("greatest(x_max - x_min, y_max - y_min, 1)")
    spatial_index = stage(
        polygons.filter(extent < float("inf"))
        .withColumn("level", F.floor(F.log2(extent)))
        .withColumn(
            "column",
            F.explode(F.sequence(bucket_index("x_min"), bucket_index("x_max"))),
        )
        .withColumn(
            "row", F.explode(F.sequence(bucket_index("y_min"), bucket_index("y_max")))
        )
    )
    levels = typed_literal(
        distinct_values(spatial_index, "level", _MAX_BUCKET_SIZES), "array<bigint>"
    )
    probes = points.withColumn("level", F.explode(levels)).withColumns(
        {"column": bucket_index("geom.x"), "row": bucket_index("geom.y")}
    )
    in_bbox = F.expr(
        "geom.x BETWEEN x_min AND x_max AND geom.y BETWEEN y_min AND y_max"
    )
    return (
        lookup_join(probes, spatial_index, ["level", "column", "row"], "inner")
        .filter(in_bbox & geometry.covers(F.col("polygon"), F.col("geom")))
        .select(*points.columns, "numnat")
    )
