"""A persisted index of dashboard columns that avoids a full grid scan when publishing a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.operators.merge import join_null_safe
from subtally.plans.dashboard import (
    LAYOUT_ROWS,
    filter_cells_by_rows,
    extract_layout_cells,
)
from subtally.sinks.tables import Table
from subtally.workspace import materialize


class GridIndex:
    """Index of a grid's layout cells (see :func:`subtally.plans.dashboard.extract_layout_cells`).

    The index is stored in the grid's folder and bucketed by header. It records the grid version it was built from and
    refreshes lazily on the next lookup, so jobs that write cells need not maintain it and an interrupted job cannot
    leave it inconsistent. A refresh reads only the cells written since that version, unless the grid was replaced or
    an existing column's header or cost input changed.
    """

    def __init__(self, grid: Table):
        self._grid = grid
        self._table = Table(
            grid.spark,
            f"{grid.versions.path}/index",
            ["app_id", "header", "row_no"],
            None,
            ["header"],
        )

    def cells_for(self, headers: DataFrame) -> DataFrame:
        """Return the cells needed to assign columns and compute costs for the days with these ``header`` values.

        A grid that has never been written has no index, so all of its cells are returned.
        """
        versions = self._grid.versions.current()
        if not versions:
            return self._grid.read()
        self._catch_up(versions[-1].number)
        return self._near(headers)

    def _near(self, headers: DataFrame) -> DataFrame:
        """Return the indexed cells for these headers, plus all width markers, which have a null header."""
        lookup_keys = materialize(
            headers.select(
                F.explode(F.array("header", F.lit(None))).alias("header")
            ).distinct()
        )
        return materialize(
            join_null_safe(
                self._table.read(near=lookup_keys), lookup_keys, ["header"], "semi"
            ).drop("header")
        )

    def _catch_up(self, grid_version: int) -> None:
        index_versions = self._table.versions.current()
        indexed_grid_version = index_versions[-1].batch if index_versions else None
        if indexed_grid_version == grid_version:
            return
        upserted = (
            None
            if indexed_grid_version is None
            else self._grid.upserted_since(indexed_grid_version)
        )
        additions = None if upserted is None else self._additions(upserted)
        self._table.begin_batch(grid_version)
        if additions is None:
            self._table.replace(extract_layout_cells(self._grid.read()))
        else:
            self._table.upsert(additions)

    def _additions(self, upserted: DataFrame) -> DataFrame | None:
        """Return the index rows to add for these cells, or ``None`` if they change an existing column's layout rows."""
        layout_cells = filter_cells_by_rows(upserted, *LAYOUT_ROWS)
        indexed = self._near(extract_layout_cells(upserted))
        widths = indexed.filter("row_no IS NULL").selectExpr(
            "app_id", "col_no AS width"
        )
        edits = (
            join_null_safe(layout_cells, indexed, upserted.columns, "anti")
            .join(widths, "app_id")
            .filter("col_no <= width")
        )
        if not edits.isEmpty():
            return None
        return extract_layout_cells(
            upserted.unionByName(
                indexed.join(upserted.select("app_id").distinct(), "app_id")
            )
        )
