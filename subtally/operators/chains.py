"""Compute expected visit counts in an absorbing Markov chain using block Gauss-Jordan elimination.

Each iteration eliminates one pivot block with a single shuffle, and a task handles at most four square blocks at a
time, so the same method scales from ten states to a hundred thousand. Block operations run in NumPy on the executors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.workspace import materialize

BLOCK_SIZE = 512

_BLOCK_KEYS = ["band", "stripe"]
_BLOCK_SCHEMA = "band long, stripe long, cells binary"


def compute_expected_visits(
    transitions: DataFrame, num_states: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the expected visits from each ``state`` to itself (``returns``) and to state 0 (``arrivals``).

    These are the diagonal and first column of the fundamental matrix ``(I - Q)^-1``. ``transitions`` holds ``Q`` as
    ``origin``, ``target`` and ``chance``, with zero-based states. Absorption must be reachable from every state.
    """
    num_row_blocks = math.ceil(num_states / block_size)
    blocks = _build_matrix_blocks(transitions, num_row_blocks, block_size)
    for pivot in range(num_row_blocks):
        blocks = materialize(
            _eliminate_pivot_block(blocks, pivot, num_row_blocks, block_size)
        )

    def extract_visits(key, pdf):
        matrices = {
            row.stripe: np.frombuffer(row.cells).reshape(block_size, block_size)
            for row in pdf.itertuples()
        }
        state_ids = key[0] * block_size + np.arange(block_size)
        return pd.DataFrame(
            {
                "state": state_ids,
                "returns": matrices[key[0]].diagonal(),
                "arrivals": matrices[0][:, 0],
            }
        )

    block_rows = blocks.where("stripe IN (0, band)").groupBy("band")
    return block_rows.applyInPandas(
        extract_visits, "state long, returns double, arrivals double"
    ).where(F.col("state") < num_states)


def _build_matrix_blocks(
    transitions: DataFrame, num_row_blocks: int, block_size: int
) -> DataFrame:
    """Build the nonzero blocks of ``I - Q``, keyed by block row (``band``) and block column (``stripe``)."""

    def build_block(key, pdf):
        block = np.eye(block_size) * (key[0] == key[1])
        np.subtract.at(
            block,
            (pdf["origin"] % block_size, pdf["target"] % block_size),
            pdf["chance"].to_numpy(),
        )
        return pd.DataFrame([(*key, block.tobytes())])

    block_offsets = transitions.sparkSession.range(
        0, num_row_blocks * block_size, block_size
    )
    diagonal = block_offsets.selectExpr("id AS origin", "id AS target", "0D AS chance")
    entries = transitions.unionByName(diagonal).selectExpr(
        "*", f"origin div {block_size} AS band", f"target div {block_size} AS stripe"
    )
    return entries.groupBy(*_BLOCK_KEYS).applyInPandas(build_block, _BLOCK_SCHEMA)


def _eliminate_pivot_block(
    blocks: DataFrame, pivot: int, num_row_blocks: int, block_size: int
) -> DataFrame:
    """Run one step of in-place inversion. The matrix is diagonally dominant, so no row swaps are needed."""

    def update_block(key, pdf):
        block_row, block_col = key
        matrices = {
            (row.band, row.stripe): np.frombuffer(row.cells).reshape(
                block_size, block_size
            )
            for row in pdf.itertuples()
        }
        left = (
            -np.eye(block_size)
            if block_row == pivot
            else matrices.get((block_row, pivot))
        )
        right = (
            np.eye(block_size)
            if block_col == pivot
            else matrices.get((pivot, block_col))
        )
        terms = (
            [matrices[block_row, block_col]]
            if (block_row, block_col) in matrices and pivot not in key
            else []
        )
        if left is not None and right is not None:
            terms.append(-left @ np.linalg.solve(matrices[pivot, pivot], right))
        return pd.DataFrame(
            [(block_row, block_col, sum(terms).tobytes())] if terms else []
        )

    def explode_destinations(axis: str):
        """Replicate blocks at the pivot index to every index on ``axis``; other blocks keep their own index."""
        return F.explode(
            F.expr(
                f"if({axis} = {pivot}, sequence(0L, {num_row_blocks - 1}L), array({axis}))"
            )
        )

    replicated = blocks.withColumn("to_band", explode_destinations("band")).withColumn(
        "to_stripe", explode_destinations("stripe")
    )
    return replicated.groupBy("to_band", "to_stripe").applyInPandas(
        update_block, _BLOCK_SCHEMA
    )
