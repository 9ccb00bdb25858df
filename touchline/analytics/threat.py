"""Expected threat (xT): the probability of scoring within a few actions from each cell of the pitch grid."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.functions.pitch import PITCH_LENGTH, PITCH_WIDTH, clamp
from touchline.functions.sql import named_columns

CELL_SIZE = 10
COLUMNS = PITCH_LENGTH // CELL_SIZE
ROWS = PITCH_WIDTH // CELL_SIZE
NUM_CELLS = COLUMNS * ROWS
LOOKAHEAD_ACTIONS = 10

# Absorbing states for actions that do not move the ball to a cell.
_GOAL, _LOST = NUM_CELLS, NUM_CELLS + 1


def _cell_index(x: str, y: str) -> str:
    column = clamp(f"{x} / {CELL_SIZE}", 0, COLUMNS - 1)
    row = clamp(f"{y} / {CELL_SIZE}", 0, ROWS - 1)
    return f"int({column}) * {ROWS} + int({row})"


def expected_threat(
    scored: DataFrame, lookahead_actions: int = LOOKAHEAD_ACTIONS
) -> DataFrame:
    """Compute xT per pitch cell; requires ``to_x`` and ``to_y``, the end location of a pass or carry.

    Spark aggregates all actions into counts per cell and outcome. The result has at most 96 x 98 rows
    regardless of input size, so the Markov chain is solved on the driver.
    """
    outcome = f"""CASE WHEN is_goal = 1 THEN {_GOAL}
                       WHEN is_carry + is_successful_pass = 1 THEN {_cell_index("to_x", "to_y")}
                       ELSE {_LOST} END"""
    transitions = (
        scored.filter("x + y IS NOT NULL AND (is_shot = 1 OR to_x + to_y IS NOT NULL)")
        .groupBy(*named_columns(start=_cell_index("x", "y"), outcome=outcome))
        .agg(*named_columns(actions="count(*)"))
        .toArrow()
    )
    counts = np.zeros((NUM_CELLS, NUM_CELLS + 2), dtype="int64")
    counts[transitions["start"].to_numpy(), transitions["outcome"].to_numpy()] = (
        transitions["actions"]
    )

    actions = counts.sum(axis=1)
    goals = counts[:, _GOAL]
    threat = np.zeros(NUM_CELLS)
    for _ in range(lookahead_actions):
        threat = (goals + counts[:, :NUM_CELLS] @ threat) / np.maximum(actions, 1)

    cell_x, cell_y = np.divmod(np.arange(NUM_CELLS, dtype="int32"), ROWS)
    grid = {
        "cell_x": cell_x,
        "cell_y": cell_y,
        "actions": actions,
        "goals": goals,
        "threat": threat,
    }
    return scored.sparkSession.createDataFrame(pa.table(grid))
