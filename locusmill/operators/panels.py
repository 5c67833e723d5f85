"""Distributed solver for positive definite systems of any size, stored as panels of consecutive matrix rows.

Each panel is one DataFrame row. Block Gauss-Jordan elimination inverts a matrix one pivot panel at a time,
so a task holds at most two panels and none are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.numerics.algebra import invert
from locusmill.runtime.arrow import Output, map_groups, pack, unpacked
from locusmill.runtime.scratch import checkpointed
from locusmill.runtime.sizing import PANEL_BYTES, num_chunks

_PANEL_SCHEMA = "unit int, packed binary, summary binary"

type Panel = SimpleNamespace


def create_panel(
    system_idx: int, panel_idx: int, values: np.ndarray, metadata: Any = None
) -> Panel:
    """Create a panel from consecutive rows of a system's matrix, with the right-hand side as the last column."""
    return SimpleNamespace(
        system=system_idx, number=panel_idx, values=values, note=metadata
    )


@dataclass(frozen=True)
class SolveResult:
    """Result of :meth:`PanelLayout.solve`.

    ``table`` holds the panels of the inverse matrices. ``solutions`` and ``notes`` (panel metadata, in panel
    order) are keyed by system.
    """

    table: DataFrame
    solutions: dict[int, np.ndarray]
    notes: dict[int, list]


@dataclass(frozen=True)
class PanelLayout:
    """Panel row ranges for ``n_systems`` systems of equal size. ``unit`` is a panel's index across all systems."""

    rows: list[slice]
    n_systems: int

    @classmethod
    def of(cls, size: int, n_systems: int, df: DataFrame) -> PanelLayout:
        height = num_chunks(size, num_chunks(8 * size**2, PANEL_BYTES.of(df)))
        return cls(
            [
                slice(start, min(size, start + height))
                for start in range(0, size, height)
            ],
            n_systems,
        )

    @property
    def n_units(self) -> int:
        return self.n_systems * len(self.rows)

    @property
    def panel_bytes(self) -> int:
        return 8 * self.rows[0].stop * self.rows[-1].stop

    def solve(
        self,
        df: DataFrame,
        key: str,
        build_panels: Callable[[int, pa.Table], Iterable[Panel]],
    ) -> SolveResult:
        """Group ``df`` by ``key``, apply ``build_panels`` to each group, then solve and invert the systems."""

        def initialise_panels(group: int, rows: pa.Table) -> Output:
            return (
                self._stored(panel, next_pivot=0) for panel in build_panels(group, rows)
            )

        n_panels = len(self.rows)
        panels_df = checkpointed(
            map_groups(df, key, self.n_units, initialise_panels, _PANEL_SCHEMA)
        )
        for pivot in range(n_panels if n_panels > 1 else 0):
            other_units = F.expr(
                f"array_remove(sequence(unit - {pivot}, unit - {pivot} + {n_panels - 1}), unit)"
            )
            pivots_df = panels_df.where(F.col("unit") % n_panels == pivot).withColumn(
                "unit", F.explode(other_units)
            )
            step = partial(self._eliminate, pivot)
            panels_df = checkpointed(
                map_groups(
                    panels_df.union(pivots_df),
                    "unit",
                    self.n_units,
                    step,
                    _PANEL_SCHEMA,
                )
            )

        solutions, metadata = {}, {}
        for panel in unpacked(
            panels_df.selectExpr("unit", "summary AS packed").toArrow().sort_by("unit")
        ):
            solutions[panel.system] = np.append(
                solutions.get(panel.system, []), panel.values
            )
            metadata.setdefault(panel.system, []).append(panel.note)
        return SolveResult(panels_df.drop("summary"), solutions, metadata)

    def _eliminate(self, pivot: int, unit: int, rows: pa.Table) -> Output:
        panels = {panel.number: panel for panel in unpacked(rows)}
        target = panels[unit % len(self.rows)]
        if target.number != pivot:
            multipliers = target.values[:, self.rows[pivot]].copy()
            target.values[:, self.rows[pivot]] = 0
            target.values -= multipliers @ panels[pivot].values
        yield self._stored(target, pivot + 1)

    def _stored(self, panel: Panel, next_pivot: int) -> dict:
        """Serialise a panel as a DataFrame row.

        If the panel is the next pivot, first multiply it by the inverse of its diagonal block and replace that
        block with the inverse.
        """
        if panel.number == next_pivot:
            inverse = invert(panel.values[:, self.rows[next_pivot]])
            panel.values = inverse @ panel.values
            panel.values[:, self.rows[next_pivot]] = inverse
        summary = create_panel(
            panel.system, panel.number, panel.values[:, -1], panel.note
        )
        return {
            "unit": panel.system * len(self.rows) + panel.number,
            "packed": pack(panel),
            "summary": pack(summary),
        }
