"""The global map grid shared by all devices, and great-circle distances.

A *position* argument is the name of a struct column with ``lon`` and ``lat`` fields, or ``POSITION_SQL``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asin,
    concat_ws,
    expr,
    least,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sqrt,
    try_add,
    when,
)

EARTH_RADIUS_KM = 6371.0

# Position struct built from the current row's lon and lat columns.
POSITION_SQL = "struct(lon, lat)"

# Grid squares per degree at the three map resolutions: about 11 km, 1.1 km and 110 m wide.
TILES_PER_DEGREE = 10
CELLS_PER_DEGREE = 100
SPOTS_PER_DEGREE = 1000

_Y_BITS = 20


def square(squares_per_degree: int, position: str = POSITION_SQL) -> dict[str, Column]:
    """Return the ``x`` and ``y`` indexes of the grid square containing a position."""
    return {
        "x": expr(f"floor({position}.lon * {squares_per_degree})"),
        "y": expr(f"floor({position}.lat * {squares_per_degree})"),
    }


def encode_square_id(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Pack a grid square's indexes into one integer id that sorts by ``x``, then ``y``."""
    return shiftleft(x, _Y_BITS) + try_add(y, lit(1 << (_Y_BITS - 1)))


def decode_square_id(number: Column | str, prefix: str = "") -> list[Column]:
    """Unpack an id from :func:`encode_square_id` into ``x`` and ``y`` columns, with ``prefix`` added to their names."""
    return [
        shiftright(number, _Y_BITS).alias(f"{prefix}x"),
        (pmod(number, lit(1 << _Y_BITS)) - (1 << (_Y_BITS - 1))).alias(f"{prefix}y"),
    ]


def square_text(number: Column) -> Column:
    """Format an id from :func:`encode_square_id` as the string 'x,y'."""
    return concat_ws(",", *decode_square_id(number))


def cell_id() -> Column:
    """Return the square id (see :func:`encode_square_id`) of the cell containing the row's position."""
    return encode_square_id(**square(CELLS_PER_DEGREE))


def great_circle_km(a: str, b: str = POSITION_SQL) -> Column:
    """Return the haversine distance between two positions, or null if either is null."""
    haversine = expr(
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    # Clamp to 1: for antipodal points, rounding error can push the haversine outside the domain of asin.
    angle = asin(sqrt(least(haversine, lit(1.0))))
    return when(expr(f"{a}.lon + {b}.lon IS NOT NULL"), angle * (2 * EARTH_RADIUS_KM))


def in_rectangle(position: str = POSITION_SQL) -> Column:
    """Return true if a position lies in the row's rectangle. Upper bounds are exclusive."""
    lon, lat = f"{position}.lon", f"{position}.lat"
    return expr(
        f"lo_lon <= {lon} AND {lon} < hi_lon AND lo_lat <= {lat} AND {lat} < hi_lat"
    )


def neighbour_offsets(radius: int) -> Column:
    """Return an array of ``dx``, ``dy`` offsets to all squares within ``radius`` on both axes, including (0, 0)."""
    offsets = range(-radius, radius + 1)
    return array(
        *[expr(f"struct({dx} AS dx, {dy} AS dy)") for dx in offsets for dy in offsets]
    )
