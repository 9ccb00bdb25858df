"""The summary used when no match is specified. Rows are ranked across all stored matches without being merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import named_columns
from touchline.operators.joins import union_all
from touchline.operators.metrics import INTERVALS, PLAYERS, TEAMS, MetricTables
from touchline.operators.ordering import with_row_number, top_n_per_group
from touchline.operators.shaping import conform_to_schema
from touchline.operators.summary import (
    ALL_MATCHES,
    LEADERS,
    LINEUP_ROWS,
    TOP_ROWS,
    TOTALS,
    build_leader_candidates,
    compute_totals,
)

OVERVIEW_SCHEMA = """
    section string, place bigint, match_id string, team string, player string, position string,
    interval_start bigint, value double, record string
"""

_RANKING_ORDER = [
    "value DESC",
    "player",
    "team",
    "position",
    "interval_start",
    "match_id",
]
_LINEUP_ORDER = ["team", "value", "player", "position", "match_id", "record"]


def build_overview(tables: MetricTables) -> DataFrame:
    """Return one row per ``section`` and ``place``: all teams, top players and intervals, leaders, totals and lineups.

    ``record`` holds all of a row's measures as JSON; the totals record is labelled ``ALL_MATCHES``. A missing
    table does not affect the other tables' sections, but the result is empty if there are no metrics at all.
    """

    def build_candidates(**rankings: tuple) -> DataFrame:
        return build_leader_candidates(tables, rankings).withColumnRenamed(
            "answer_type", "section"
        )

    top_n_candidates_df = build_candidates(
        players=(PLAYERS, "participation_total"),
        intervals=(INTERVALS, "events_in_interval"),
    )
    leader_candidates_df = build_candidates(**LEADERS).selectExpr(
        "* EXCEPT (position)", "string(NULL) AS position"
    )
    stack_args = ", ".join(f"'{name}', double({name})" for name in TOTALS)
    totals_df = compute_totals(
        tables.teams.selectExpr("*", f"'{ALL_MATCHES}' AS scope"), by="scope"
    )
    section_dfs = [
        with_row_number(
            build_candidates(teams=(TEAMS, "total_events")),
            ["section"],
            _RANKING_ORDER,
            "place",
            kind="bigint",
        ),
        top_n_per_group(
            top_n_candidates_df, ["section"], _RANKING_ORDER, TOP_ROWS, rank="place"
        ),
        top_n_per_group(
            leader_candidates_df,
            ["section"],
            [*_RANKING_ORDER, "record"],
            1,
            rank="place",
        ),
        totals_df.selectExpr(
            f"stack({len(TOTALS)}, {stack_args}) AS (section, value)",
            "1 AS place",
            "struct(*) AS record",
        ),
    ]
    if not all(df.isEmpty() for df in (tables.teams, tables.players, tables.intervals)):
        lineups_df = tables.lineups.select(
            "*",
            *named_columns(
                section="'lineups'", value="jersey_number", record="struct(*)"
            ),
        )
        section_dfs.append(
            top_n_per_group(
                lineups_df, ["section"], _LINEUP_ORDER, LINEUP_ROWS, rank="place"
            )
        )
    return union_all(
        conform_to_schema(df.withColumn("record", F.to_json("record")), OVERVIEW_SCHEMA)
        for df in section_dfs
    )
