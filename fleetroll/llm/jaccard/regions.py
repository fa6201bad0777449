"""One step of the metric-space join: partition a region into Voronoi cells (based on Jacox and Samet, 2008).

A region holds *home rows*, which are assigned to it, and *probe rows*. Home rows are joined with each other and with
the probe rows. Some home rows become pivots and are compared with every row, which finds all their links. Every other
home row is assigned to the cell of its nearest pivot. Jaccard distance is a metric, so a row at distance d from its
nearest pivot can only have matches in cells whose pivots are within d + 2r, where r is the distance threshold. It is
replicated to those cells as a probe row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from fleetroll.llm.arrays import mix_hash64
from fleetroll.llm.jaccard.components import find_component_roots
from fleetroll.llm.jaccard.shingles import ShingleSets

# State of the links among a region's home rows: not yet computed, computed by another task, or known to connect all.
OPEN, DELEGATED, CONNECTED = range(3)

# Tolerance added to floating-point bounds. Links themselves are tested with exact integer arithmetic.
ROUNDING_TOLERANCE = 1e-9
_INITIAL_SLACK = 0.05


@dataclass(frozen=True)
class Region:
    """Row indices into a task's shingle sets, with a mask marking the home rows."""

    rows: np.ndarray
    is_home: np.ndarray
    state: int
    depth: int

    @property
    def has_work(self) -> bool:
        home_count = int(self.is_home.sum())
        return home_count > 0 and (
            home_count < len(self.rows) or (home_count > 1 and self.state == OPEN)
        )


@dataclass(frozen=True)
class JaccardSpace:
    """The shingle sets of one task. Links are arrays with one (row, other row, intersection size) entry per pair.

    Unless ``all_links`` is set, rows already known to be connected are not compared. A large cluster of
    near-duplicates then costs only a few comparisons per member.
    """

    keys: np.ndarray
    sets: ShingleSets
    threshold: Fraction
    all_links: bool

    def join(self, region: Region, pivot_count: int) -> Iterator[np.ndarray]:
        """Yield a region's links by splitting it recursively, using the first home rows as pivots."""
        stack = [region]
        while stack:
            region = stack.pop()
            links, cells = self.split(
                region, np.flatnonzero(region.is_home)[:pivot_count]
            )
            yield links
            stack.extend(cell for cell in cells if cell.has_work)

    def split(
        self, region: Region, pivots: np.ndarray
    ) -> tuple[np.ndarray, list[Region]]:
        """Return the links of ``pivots`` (indices within the region) and the cells containing all remaining links.

        Each pivot has a core cell for the home rows it connects and an outer cell for the rest. Core cells come first.
        """
        rows = region.rows
        sizes = self.sets.sizes[region.rows]
        intersection = self.sets.overlaps(rows, rows[pivots])
        union = sizes[:, None] + sizes[pivots] - intersection
        is_linked = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

        needs_matching = ~region.is_home | (region.state == OPEN)
        row_idx, pivot_idx = np.nonzero(
            is_linked & needs_matching[:, None] & (rows[:, None] != rows[pivots])
        )
        links = np.stack(
            [rows[row_idx], rows[pivots[pivot_idx]], intersection[row_idx, pivot_idx]],
            axis=1,
        )

        is_pending = np.ones(len(rows), bool)
        is_pending[pivots] = False
        if not (is_pending & region.is_home).any():
            return links, []
        if region.state == CONNECTED:
            is_pending &= region.is_home | ~is_linked.any(axis=1)

        home_cells, in_window = self._cells(
            region, pivots, 1 - intersection / union, is_linked
        )
        cells = np.arange(2 * len(pivots))
        home_mask = region.is_home[:, None] & (home_cells[:, None] == cells)
        # For two home rows in different cells, only the one in the higher-numbered cell probes the other's cell.
        probe_mask = (
            in_window
            & needs_matching[:, None]
            & (~region.is_home[:, None] | (cells < home_cells[:, None]))
        )
        in_cell = (home_mask | probe_mask) & is_pending[:, None]
        states = [CONNECTED] * len(pivots) + [region.state] * len(pivots)
        return links, [
            Region(
                rows[in_cell[:, cell]],
                home_mask[in_cell[:, cell], cell],
                state,
                region.depth + 1,
            )
            for cell, state in enumerate(states)
        ]

    def _cells(
        self,
        region: Region,
        pivots: np.ndarray,
        distances: np.ndarray,
        is_linked: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's home cell and a mask of the cells that may contain its remaining matches.

        A central pivot can be nearest to almost every row. To limit this skew, each row picks by hash among the pivots
        within some slack of its nearest, and search windows widen by the same amount. The slack doubles at each level,
        which keeps the recursion depth logarithmic.
        """
        radius = float(1 - self.threshold)
        slack = _INITIAL_SLACK * (2 ** min(region.depth, 5) - 1)
        keys = self.keys[region.rows].view(np.uint64)
        min_distances = distances.min(axis=1, keepdims=True)
        tiebreakers = mix_hash64(mix_hash64(keys)[:, None] + keys[pivots]) | np.uint64(
            1
        )
        outer_cells = len(pivots) + np.argmax(
            tiebreakers * (distances <= min_distances + slack), axis=1
        )
        in_outer_window = (
            distances <= min_distances + slack + 2 * radius + ROUNDING_TOLERANCE
        )
        if self.all_links or region.state == CONNECTED:
            return outer_cells, np.hstack(
                [np.zeros_like(in_outer_window), in_outer_window]
            )

        pivot_components = find_component_roots(
            len(pivots), *np.nonzero(is_linked[pivots])
        )
        is_connected = is_linked @ (pivot_components[:, None] == pivot_components)
        in_core_window = (distances <= 2 * radius + ROUNDING_TOLERANCE) & ~is_connected
        return np.where(
            is_linked.any(axis=1), distances.argmin(axis=1), outer_cells
        ), np.hstack([in_core_window, in_outer_window])
