"""Arithmetic for the grid that divides a bounding box into blocks.

The edges of an axis from ``lo`` to ``hi`` match ``numpy.arange(lo, hi, step)`` bit for bit. A block
covers the half-open interval ``[edge, edge + step)``. Floating-point rounding can make that upper bound
differ from the next edge in the last bit, so a value may fall in two adjacent blocks or in neither.
"""

import math
from dataclasses import dataclass
from numbers import Real

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fleetgrid.functions.columns import double

# Caps the index of extreme outliers to prevent 64-bit overflow.
_MAX_INDEX = double(2**62)


def is_valid_step(step: object) -> bool:
    """Return whether ``step`` is a valid block size: a positive, finite number."""
    return isinstance(step, Real) and math.isfinite(step) and step > 0


def edge_count(axis: str, step: str) -> Column:
    """Return the edge count of the row's bounding box on axis 'lon' or 'lat'; 0 if its extent is zero or negative."""
    return expr(f"greatest(ceil((hi_{axis} - lo_{axis}) / {step}), 0)")


@dataclass(frozen=True)
class GridAxis:
    """Column expressions for one axis of the row's grid.

    For the axis 'lon', they read the grid origin from ``lo_lon``, the edge count from ``n_lon``,
    the point's coordinate from ``lon`` and the edge index from the column named by ``index``.
    """

    name: str
    index: str
    step: float

    def edge_count(self) -> Column:
        """Return the number of edges that fit in the row's bounding box."""
        return edge_count(self.name, double(self.step))

    def edge(self) -> Column:
        """Return the coordinate of the row's edge."""
        return expr(self._edge(self.index))

    def edges(self, start: str, count: str) -> Column:
        """Return an ascending array of ``count`` edges from index ``start``; both arguments are SQL expressions."""
        indices = f"sequence({start}, {start} + {count} - 1)"
        return expr(
            f"if({count} > 0, transform({indices}, k -> {self._edge('k')}), array())"
        )

    def nearest_edge(self) -> Column:
        """Return the index of the edge nearest to the point. Only the two adjacent blocks can contain the point."""
        quotient = f"try_divide({self.name} - lo_{self.name}, {self._pitch})"
        return expr(f"floor(least(greatest({quotient}, 0D), {_MAX_INDEX}) + 0.5D)")

    def holding_offsets(self) -> Column:
        """Return the offsets of the blocks below (-1) and above (0) the row's edge that contain the point, or null."""
        in_lower = self._holds(f"({self.index} - 1)")
        in_upper = self._holds(self.index)
        return expr(
            f"if({in_lower}, if({in_upper}, array(-1, 0), array(-1)), if({in_upper}, array(0), NULL))"
        )

    @property
    def _pitch(self) -> str:
        """SQL for the effective edge spacing: the step after the rounding caused by adding it to the origin."""
        return f"((lo_{self.name} + {double(self.step)}) - lo_{self.name})"

    def _edge(self, edge_index: str) -> str:
        return f"(lo_{self.name} + {edge_index} * {self._pitch})"

    def _holds(self, block_index: str) -> str:
        value, edge = self.name, self._edge(block_index)
        return f"{edge} <= {value} AND {value} < {edge} + {double(self.step)} AND 0 <= {block_index} AND {block_index} < n_{value}"


@dataclass(frozen=True)
class Steps:
    """The size of a block in degrees."""

    lon: float
    lat: float

    def __post_init__(self) -> None:
        if not (is_valid_step(self.lon) and is_valid_step(self.lat)):
            raise ValueError(
                f"grid steps must be positive and finite, got lon={self.lon!r}, lat={self.lat!r}"
            )

    @property
    def axes(self) -> tuple[GridAxis, GridAxis]:
        """The longitude and latitude axes, with block index columns ``i`` and ``j`` respectively."""
        return GridAxis("lon", "i", self.lon), GridAxis("lat", "j", self.lat)
