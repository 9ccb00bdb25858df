"""Entity resolution for players that appear under multiple name variants and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.sql import named_columns
from touchline.operators.graphs import connected_components
from touchline.operators.sizing import prepare_lookup_side
from touchline.sources.scratch import materialize


def _build_star_edges(appearances: DataFrame, join_keys: list[str]) -> DataFrame:
    """Link each row to the minimum node with the same ``join_keys``, avoiding all-pairs edges."""
    min_nodes = appearances.groupBy(*join_keys).agg(*named_columns(other="min(node)"))
    return appearances.join(prepare_lookup_side(min_nodes), join_keys).select(
        "node", "other"
    )


def identity_groups(clean: DataFrame) -> DataFrame:
    """Assign each combination of team, name and id to a group that represents one player.

    Ids match across teams; names match case-insensitively and only within a team. Each group uses its
    minimum message id as the group id and its most frequent spelling as the canonical name.
    """
    appearances = materialize(
        clean.filter("player != ''")
        .groupBy("team", "player", "player_id")
        .agg(
            *named_columns(
                events="count(*)", node="min(message_id)", spelling="lower(player)"
            )
        )
    )
    edges = _build_star_edges(appearances, ["player_id"]).union(
        _build_star_edges(appearances, ["team", "spelling"])
    )
    members = appearances.join(connected_components(edges), "node", "left").selectExpr(
        "* EXCEPT (component)", "coalesce(component, node) AS component"
    )
    groups = members.groupBy("component").agg(
        *named_columns(
            group_id="min(node)",
            group_size="count(*)",
            main_name="min_by(player, struct(-events, player))",
        )
    )
    return members.join(prepare_lookup_side(groups), "component").selectExpr(
        "team", "player", "player_id", "events", "group_id", "group_size", "main_name"
    )
