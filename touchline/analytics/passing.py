"""Passing metrics: expected assists, pass networks and player centrality."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.errors import ConvergenceError
from touchline.functions.numbers import rounded_sum
from touchline.functions.sql import named_columns
from touchline.operators.sizing import prepare_lookup_side, get_rows_per_task
from touchline.sources.scratch import ScratchWorkspace, materialize

DAMPING = 0.85
_TOLERANCE = 1e-12
# Each iteration multiplies the error by at most DAMPING, so this limit brings it well below the tolerance.
_MAX_ITERATIONS = math.ceil(math.log(_TOLERANCE * 1e-6, DAMPING))
_NODE_KEY = ["team", "player"]


def expected_assists(current: DataFrame) -> DataFrame:
    """Compute each passer's expected assists from the shots they set up; requires the ``key_pass_id`` column."""
    required_cols = [
        "match_id",
        "event_id",
        "key_pass_id",
        "team",
        "player",
        "is_pass",
        "is_shot",
        "is_goal",
        "shot_xg",
    ]
    current = materialize(
        current.filter("is_pass + is_shot = 1").select(*required_cols)
    )
    shots = (
        current.filter("is_shot = 1")
        .groupBy("match_id", *named_columns(event_id="key_pass_id", shooter="player"))
        .agg(*named_columns(shots="count(*)", goals="sum(is_goal)", xg="sum(shot_xg)"))
    )
    passes = current.filter("is_pass = 1 AND player IS NOT NULL").select(
        "match_id", "event_id", "team", "player"
    )
    aggregates = named_columns(
        chances="sum(shots)",
        goals="sum(goals)",
        shooters="count(DISTINCT shooter)",
        xa=rounded_sum("xg"),
    )
    return (
        passes.join(shots, ["match_id", "event_id"])
        .groupBy("team", "player")
        .agg(*aggregates)
    )


def _filter_passes_with_recipient(events: DataFrame) -> DataFrame:
    passes = events.filter(
        "is_pass = 1 AND player IS NOT NULL AND pass_recipient IS NOT NULL"
    )
    return passes.withColumnsRenamed(
        {"player": "passer", "pass_recipient": "recipient"}
    )


def pass_network(current: DataFrame) -> DataFrame:
    """Build directed pass edges per match and team, including completed passes in the reverse direction."""
    links = (
        _filter_passes_with_recipient(current)
        .groupBy("match_id", "team", "passer", "recipient")
        .agg(
            *named_columns(
                attempts="count(*)",
                completed="sum(is_successful_pass)",
                mean_x="avg(x)",
                mean_y="avg(y)",
            )
        )
    )
    pair_window = "OVER (PARTITION BY match_id, team, least(passer, recipient), greatest(passer, recipient))"
    return links.selectExpr(
        "* EXCEPT (mean_x, mean_y)",
        f"sum(completed) {pair_window} - IF(passer = recipient, 0, completed) AS returned",
        "mean_x",
        "mean_y",
    )


def centrality(scored: DataFrame) -> DataFrame:
    """Compute each player's PageRank in their team's graph of completed passes across all matches.

    Solves mass = 1 + damping * inflow and normalises each team to sum to 1, which is equivalent to PageRank
    with uniform redistribution from dangling nodes. Uses block Jacobi iteration: a team's players are
    hash-partitioned into blocks whose edges fit in one task. Each iteration solves every block with the
    cross-block inflow held fixed, then updates that inflow with a join, until convergence.
    """
    with ScratchWorkspace(scored.sparkSession, "centrality") as workspace:
        players, edges = _build_partitioned_graph(scored, workspace)
        intra_block = edges.filter("block = to_block")
        cross_block = edges.filter("block != to_block")
        inflows = players.withColumn("inflow", F.lit(0.0))
        for _ in range(_MAX_ITERATIONS):
            blocks = inflows.groupBy("team", "block").cogroup(
                intra_block.groupBy("team", "block")
            )
            masses = workspace.store(
                blocks.applyInArrow(
                    _solve_block, f"{inflows.schema.toDDL()}, mass double"
                )
            )
            flows = cross_block.join(masses, _NODE_KEY).groupBy(
                "team", *named_columns(player="recipient")
            )
            updated = masses.join(
                flows.agg(*named_columns(arriving="sum(share * mass)")),
                _NODE_KEY,
                "left",
            )
            if updated.filter(
                f"abs(arriving - inflow) > {_TOLERANCE} * mass"
            ).isEmpty():
                totals = prepare_lookup_side(
                    masses.groupBy("team").agg(*named_columns(total="sum(mass)"))
                )
                ranked = masses.join(totals, "team")
                return materialize(
                    ranked.selectExpr(
                        *_NODE_KEY, "sent", "received", "mass / total AS centrality"
                    )
                )
            inflows = updated.selectExpr(
                *players.columns, "coalesce(arriving, 0D) AS inflow"
            )
    raise ConvergenceError(
        f"The passing flows did not settle in {_MAX_ITERATIONS} rounds."
    )


def _build_partitioned_graph(
    scored: DataFrame, workspace: ScratchWorkspace
) -> tuple[DataFrame, DataFrame]:
    """Return the players with their ``block``, and the edges weighted by ``share`` of the passer's passes."""
    completed = _filter_passes_with_recipient(scored).filter("is_successful_pass = 1")
    pairs = completed.groupBy("team", *named_columns(player="passer"), "recipient")
    links = workspace.store(pairs.agg(*named_columns(passes="count(*)")))
    num_blocks = f"ceil(count(*) / {get_rows_per_task(scored.sparkSession)})"
    block_counts = prepare_lookup_side(
        links.groupBy("team").agg(*named_columns(blocks=num_blocks))
    )
    endpoints = links.selectExpr(
        "team",
        "stack(2, player, passes, 0L, recipient, 0L, passes) AS (player, sent, received)",
    )
    totals = endpoints.groupBy(*_NODE_KEY).agg(
        *named_columns(sent="sum(sent)", received="sum(received)")
    )
    players = workspace.store(
        totals.join(block_counts, "team").selectExpr(
            "*", "pmod(xxhash64(player), blocks) AS block"
        )
    )
    edges = links.join(players, _NODE_KEY).selectExpr(
        *_NODE_KEY,
        "recipient",
        "passes / sent AS share",
        "block",
        "pmod(xxhash64(recipient), blocks) AS to_block",
    )
    return players, workspace.store(edges)


def _solve_block(players: pa.Table, links: pa.Table) -> pa.Table:
    mass = base_mass = 1 + DAMPING * players["inflow"].to_numpy()
    passer_idx, recipient_idx = (
        pc.index_in(links[column], players["player"]).to_numpy()
        for column in ("player", "recipient")
    )
    weights = links["share"].to_numpy()
    for _ in range(_MAX_ITERATIONS):
        mass = base_mass + DAMPING * np.bincount(
            recipient_idx, weights * mass[passer_idx], len(mass)
        )
    return players.append_column("mass", pa.array(mass))
