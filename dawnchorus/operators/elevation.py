"""Read elevations from a tiled raster.

The raster is a regular grid, so a point's tile can be computed from its coordinates and the
spatial lookup becomes an equi-join on the tile's column and row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dawnchorus.operators.joins import lookup_join
from dawnchorus.operators.skipping import push_down_key_filter


@dataclass(frozen=True)
class Raster:
    """Layout of the raster: its north-west corner, metres per cell and cells per tile side.

    The methods build SQL expressions over a point column, shared by the jobs and SQL functions.
    """

    west: float = 0
    north: float = 7_200_000
    cell_size: float = 50
    tile_cells: int = 32

    def cell(self, point: str) -> tuple[str, str]:
        """Return the global column and row of the cell containing a point."""
        return (
            f"floor(({point}.x - {self.west}) / {self.cell_size})",
            f"floor(({self.north} - {point}.y) / {self.cell_size})",
        )

    def cell_centre(self, point: str) -> str:
        """Return the centre of the cell containing a point."""
        column, row = self.cell(point)
        x = f"{self.west} + ({column} + 0.5d) * {self.cell_size}"
        y = f"{self.north} - ({row} + 0.5d) * {self.cell_size}"
        return f"named_struct('x', {x}, 'y', {y})"

    def tile(self, point: str) -> list[str]:
        """Return the column and row of the tile containing a point."""
        return [f"floor({index} / {self.tile_cells})" for index in self.cell(point)]

    def offset(self, point: str) -> str:
        """Return the index of a point's cell in its tile's ``cells`` array."""
        column, row = (
            f"pmod({index}, {self.tile_cells})" for index in self.cell(point)
        )
        return f"CAST({row} * {self.tile_cells} + {column} AS INT)"


def altitude_sql(cells: str, offset: str) -> str:
    """Build SQL for a cell's altitude in metres, rounded half to even, or null if not finite."""
    return f"try_cast(rint(get({cells}, {offset})) AS INT)"


NATIONAL_RASTER = Raster()
_TILE_KEY = ["tile_col", "tile_row"]


def prune_tiles(
    points: DataFrame, dem_tiles: DataFrame, raster: Raster = NATIONAL_RASTER
) -> DataFrame:
    """Push down a filter so that the scan skips most tiles containing no ``geom``."""
    return push_down_key_filter(
        dem_tiles, points.selectExpr(*raster.tile("geom")).toDF(*_TILE_KEY)
    )


def with_altitude(
    df: DataFrame, dem_tiles: DataFrame, raster: Raster = NATIONAL_RASTER
) -> DataFrame:
    """Add the ``altitude`` at ``geom``. For duplicate tiles, the lowest ``rid`` is used.

    Tiles are large, so the distinct cells needed are joined to them and only the extracted
    altitudes are joined back to the input.
    """
    cell_key = [*_TILE_KEY, "cell_offset"]
    key_exprs = [*raster.tile("geom"), raster.offset("geom")]
    keyed_points = df.withColumns(dict(zip(cell_key, map(F.expr, key_exprs))))
    altitudes = (
        lookup_join(
            dem_tiles, keyed_points.select(*cell_key).distinct(), _TILE_KEY, "inner"
        )
        .groupBy(*cell_key)
        .agg(
            F.min_by(F.expr(altitude_sql("cells", "cell_offset")), "rid").alias(
                "altitude"
            )
        )
    )
    return lookup_join(keyed_points, altitudes, cell_key).drop(*cell_key)
