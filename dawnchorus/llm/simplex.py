"""Distance bounds from the n-simplex projection.

Pivots form the base of a simplex. A point's distances to the pivots determine an apex above that
base, given by its coordinates in the base hyperplane followed by its height. The distance between
two apexes is a lower bound on the distance between their points, and reflecting one apex across
the base gives an upper bound (Connor, Vadicamo and Rabitti 2017, High-dimensional simplexes for
supermetric search).
"""

import numpy as np

from dawnchorus.llm.vectors import upcast_for_distances

# Minimum pivot height above the base, as a fraction of the longest edge. Lower ones only add noise.
_MIN_HEIGHT = 0.01


def squared_distances(points: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Return the exact squared distance from each point to each of a few reference points."""
    points, references = upcast_for_distances(points, references)
    return np.stack(
        [((points - reference) ** 2).sum(axis=1) for reference in references], axis=1
    )


def _inner_products(sq_distances: np.ndarray, sq_edges: np.ndarray) -> np.ndarray:
    """Compute point-pivot inner products by the law of cosines, with the first pivot as origin."""
    return (sq_distances[:, :1] + sq_edges - sq_distances).astype(float) / 2


class Simplex:
    """A simplex base of up to ``most_pivots`` pivots selected from integer points.

    Selection starts with the first point and greedily adds the point farthest from the base.
    """

    def __init__(self, points: np.ndarray, most_pivots: int):
        sq_edges = squared_distances(points, points[:1])[:, 0]
        pivot_indices = [0]
        coords = np.zeros((len(points), 0))
        while len(pivot_indices) < most_pivots:
            sq_heights = sq_edges.astype(float) - (coords**2).sum(axis=1)
            next_pivot = int(sq_heights.argmax())
            if sq_heights[next_pivot] <= _MIN_HEIGHT**2 * float(sq_edges.max()):
                break
            pair = [0, next_pivot]
            products = _inner_products(
                squared_distances(points, points[pair]), sq_edges[pair]
            )[:, 1]
            new_coords = (products - coords @ coords[next_pivot]) / np.sqrt(
                sq_heights[next_pivot]
            )
            pivot_indices = [*pivot_indices, next_pivot]
            coords = np.column_stack([coords, new_coords])
        self.pivots = points[pivot_indices]
        self._edges = sq_edges[pivot_indices]
        base = coords[pivot_indices[1:]]
        self._to_base = np.linalg.inv(base).T
        # Heights are square roots of differences, so they lose half of their significant digits.
        condition_number = np.linalg.cond(base) if base.size else 1.0
        self._doubt = (
            8 * condition_number * np.sqrt(len(pivot_indices) * np.finfo(float).eps)
        )

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Project each point to one coordinate per pivot, using only its distances to them."""
        sq_distances = squared_distances(points, self.pivots)
        coords = _inner_products(sq_distances, self._edges)[:, 1:] @ self._to_base
        sq_heights = sq_distances[:, 0].astype(float) - (coords**2).sum(axis=1)
        return np.column_stack([coords, np.sqrt(sq_heights.clip(0))])

    def bounds(
        self, apexes: np.ndarray, other_apexes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper distance bounds for each pair, widened for rounding error."""
        norms = np.linalg.norm(apexes, axis=1)[:, None]
        other_norms = np.linalg.norm(other_apexes, axis=1)
        sq_lower = (norms**2 + other_norms**2 - 2 * apexes @ other_apexes.T).clip(0)
        sq_upper = sq_lower + 4 * apexes[:, -1:] * other_apexes[:, -1]
        tolerance = self._doubt * (norms + other_norms)
        return np.sqrt(sq_lower) - tolerance, np.sqrt(sq_upper) + tolerance
