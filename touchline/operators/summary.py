"""Compute totals, leaders, rankings and structured summaries for all matches at once."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from touchline.functions.numbers import rounded_sum
from touchline.functions.sql import named_columns
from touchline.functions.text import filled
from touchline.operators.joins import left_join_all, union_all
from touchline.operators.metrics import (
    GRAINS,
    INTERVALS,
    PLAYERS,
    TEAMS,
    Grain,
    MetricTables,
)
from touchline.operators.ordering import (
    RunningAggregate,
    first_row_per_group,
    collect_ordered_sql,
    with_small_group_running_aggregates,
    top_n_per_group,
)

# The label for totals across all matches, and the status of a match missing from the metric tables.
ALL_MATCHES = "latest_available"
NO_METRICS = "no_metrics_found"

TOTALS = {
    "events": "sum(total_events)",
    "passes": "sum(passes)",
    "successful_passes": "sum(successful_passes)",
    "shots": "sum(shots)",
    "goals": "sum(goals)",
    "xg_total": rounded_sum("xg_total"),
    "fouls_committed": "sum(fouls_committed)",
    "ball_recoveries": "sum(ball_recoveries)",
    "pressures": "sum(pressures)",
    "obv_total_net": rounded_sum("obv_total_net"),
}

# Maps each leader category to the grain whose rows are ranked and the measure to rank by.
LEADERS = {
    "top_team_by_total_events": (TEAMS, "total_events"),
    "top_team_by_recoveries": (TEAMS, "ball_recoveries"),
    "top_team_by_xg": (TEAMS, "xg_total"),
    "top_team_by_pass_success": (TEAMS, "pass_success_rate"),
    "top_player_by_participation": (PLAYERS, "participation_total"),
    "top_player_by_contribution": (PLAYERS, "game_contribution"),
    "top_player_by_xg": (PLAYERS, "xg_total"),
    "highest_intensity_interval": (INTERVALS, "events_in_interval"),
}

TOP_ROWS, LINEUP_ROWS = 10, 30
TEAM_ORDER = ["total_events DESC", "team"]
LINEUP_ORDER = ["team", "jersey_number", "player", "position", "formation"]

_CANDIDATE_COLUMNS = {
    TEAMS: [
        "team",
        "string(NULL) AS player",
        "string(NULL) AS position",
        "bigint(NULL) AS interval_start",
    ],
    PLAYERS: ["team", "player", "position", "bigint(NULL) AS interval_start"],
    INTERVALS: [
        "team",
        "string(NULL) AS player",
        "string(NULL) AS position",
        "minute_interval_start AS interval_start",
    ],
}


def compute_totals(teams_df: DataFrame, by: str = "match_id") -> DataFrame:
    """Aggregate team rows into the ten headline totals for each match."""
    return teams_df.groupBy(by).agg(*named_columns(**TOTALS))


def compute_totals_with_overall(teams_df: DataFrame) -> DataFrame:
    """Return per-match totals (``scope`` 'match') and the grand total (``scope`` 'all')."""
    rollup_df = teams_df.rollup("match_id").agg(
        *named_columns(overall="grouping(match_id) = 1", **TOTALS)
    )
    return rollup_df.selectExpr(
        "IF(overall, 'all', 'match') AS scope",
        f"IF(overall, '{ALL_MATCHES}', match_id) AS match_id",
        *TOTALS,
    )


def build_leader_candidates(
    tables: MetricTables,
    rankings: Mapping[str, tuple[Grain, str]],
    by: str = "match_id",
) -> DataFrame:
    """Unpivot each metric row into one candidate per applicable ``answer_type`` in ``rankings``, with its ``value``."""
    candidate_dfs = []
    for grain in GRAINS:
        if stack_args := [
            f"'{name}', double({measure})"
            for name, (source_grain, measure) in rankings.items()
            if source_grain is grain
        ]:
            candidate_dfs.append(
                getattr(tables, grain.name).selectExpr(
                    by,
                    f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (answer_type, value)",
                    *_CANDIDATE_COLUMNS[grain],
                    "match_id AS played_in",
                    f"struct({', '.join([*grain.key, *grain.measures])}) AS record",
                )
            )
    return union_all(candidate_dfs)


def find_leaders(
    tables: MetricTables, answer_types: Iterable[str] = LEADERS, by: str = "match_id"
) -> DataFrame:
    """Return the leader for each match and ``answer_type``, with its ``value`` and full ``record``.

    Ties are broken by player name, then team name, then interval start, all ascending.
    """
    candidates_df = build_leader_candidates(
        tables, {name: LEADERS[name] for name in answer_types}, by
    )
    order = ["value DESC", "player", "team", "interval_start", "position", "played_in"]
    return first_row_per_group(candidates_df, [by, "answer_type"], order).selectExpr(
        by, "answer_type", "team", "player", "interval_start", "value", "record"
    )


def collect_leaders_by_type(
    tables: MetricTables,
    answer_types: Iterable[str] = LEADERS,
    by: str = "match_id",
    *,
    records: bool = False,
) -> DataFrame:
    """Return one row per match, with ``leaders`` as a map from answer type to leader."""
    fields = "answer_type, team, player, interval_start, value" + (
        ", record" if records else ""
    )
    entries = collect_ordered_sql(
        "answer_type", f"struct(answer_type, struct({fields}))"
    )
    return (
        find_leaders(tables, answer_types, by)
        .groupBy(by)
        .agg(*named_columns(leaders=f"map_from_entries({entries})"))
    )


def compute_leaders_and_totals(
    tables: MetricTables, by: str = "match_id", *, records: bool = False
) -> DataFrame:
    """Return leaders and totals for every match in any metric table. Totals are zero if a match has no team rows."""
    leaders_df = collect_leaders_by_type(tables, by=by, records=records)
    return leaders_df.join(compute_totals(tables.teams, by), by, "left").fillna(
        0, list(TOTALS)
    )


def rank_teams(teams_df: DataFrame) -> DataFrame:
    """Add each team's ``rank`` within its match, by descending event count."""
    ranked_df = with_small_group_running_aggregates(
        teams_df, ["match_id"], TEAM_ORDER, rank=RunningAggregate("sum", "1")
    )
    return ranked_df.selectExpr("* EXCEPT (rank)", "int(rank) AS rank")


def top_players(players_df: DataFrame, limit: int = TOP_ROWS) -> DataFrame:
    """Return each match's top players by participation. A player is ranked separately for each position."""
    order = ["participation_total DESC", "player", "team", "position"]
    return top_n_per_group(players_df, ["match_id"], order, limit).selectExpr(
        "match_id",
        "rank",
        "team",
        "player",
        "position",
        "participation_total",
        "passes",
        "shots",
        "goals",
        "xg_total",
        "game_contribution",
    )


def top_intervals(intervals_df: DataFrame, limit: int = TOP_ROWS) -> DataFrame:
    """Return each match's top five-minute team intervals by event count."""
    order = ["events_in_interval DESC", "team", "minute_interval_start"]
    return top_n_per_group(intervals_df, ["match_id"], order, limit).selectExpr(
        "match_id",
        "rank",
        "team",
        "minute_interval_start AS interval_start",
        "minute_interval_end AS interval_end",
        "events_in_interval AS events",
        "passes_in_interval AS passes",
        "shots_in_interval AS shots",
        "recoveries_in_interval AS recoveries",
        "pressures_in_interval AS pressures",
        "xg_in_interval AS xg",
    )


def get_starting_lineups(
    lineups_df: DataFrame, limit: int = LINEUP_ROWS, by: str = "match_id"
) -> DataFrame:
    """Return the first ``limit`` starters of each match, ordered by team and jersey number."""
    starters_df = top_n_per_group(
        lineups_df.filter(f"{by} IS NOT NULL"), [by], LINEUP_ORDER, limit, rank="place"
    )
    return starters_df.selectExpr(
        by, "place", "team", "formation", "jersey_number", "player", "position"
    )


def get_match_teams(teams_df: DataFrame, lineups_df: DataFrame) -> DataFrame:
    """Return each match's named teams numbered in report order: by descending event count, then lineup-only teams."""
    metric_teams_df = teams_df.selectExpr("match_id", "team", "total_events")
    lineup_teams_df = get_starting_lineups(lineups_df).selectExpr(
        "match_id", "team", "0L AS total_events"
    )
    # A team with a blank name is not numbered, but its events still show that the match was played.
    numbered_df = with_small_group_running_aggregates(
        metric_teams_df.unionByName(lineup_teams_df)
        .groupBy("match_id", "team")
        .agg(*named_columns(total_events="max(total_events)")),
        ["match_id"],
        TEAM_ORDER,
        team_no=RunningAggregate("sum", "IF(team != '', 1, 0)"),
        most_events=RunningAggregate("max", "total_events"),
    )
    return numbered_df.filter("team != '' AND most_events > 0").selectExpr(
        "match_id",
        "team",
        "int(team_no) AS team_no",
        "total_events",
        "IF(total_events > 0, 'metrics', 'lineup') AS origin",
    )


def _collect_ranked_rows(
    ranked_df: DataFrame, rank_col: str, output_col: str
) -> DataFrame:
    """Collect each match's top-N rows into one array column, ordered by ``rank_col``."""
    row_struct = f"struct({', '.join(column for column in ranked_df.columns if column != 'match_id')})"
    return ranked_df.groupBy("match_id").agg(
        *named_columns(**{output_col: collect_ordered_sql(rank_col, row_struct)})
    )


def _summary_json_sql(array_cols: Iterable[str]) -> str:
    """Return SQL that serializes a match's totals, leaders and ``array_cols`` as one JSON object."""
    fields = [
        "match_id",
        f"struct({', '.join(TOTALS)}) AS totals",
        "map_values(leaders) AS leaders",
        *(f"coalesce({name}, array()) AS {name}" for name in array_cols),
    ]
    return f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'false'))"


def with_requested_matches(
    matches_df: DataFrame, requests_df: DataFrame | None
) -> DataFrame:
    """Mark existing matches as 'ok' and add an otherwise null ``NO_METRICS`` row for each missing requested match."""
    matches_df = matches_df.selectExpr("*", "'ok' AS status")
    if requests_df is None:
        return matches_df
    requested_ids_df = (
        requests_df.select("match_id").filter("match_id != ''").distinct()
    )
    return matches_df.join(requested_ids_df, "match_id", "full").fillna(
        {"status": NO_METRICS}
    )


def summarize(tables: MetricTables, requests_df: DataFrame | None = None) -> DataFrame:
    """Return one row per match with headline totals and leaders as columns, and the full summary as JSON.

    A ``match_id`` in ``requests_df`` that has no metrics is flagged and never falls back to other matches' data.
    """
    team_struct = f"struct(team, {', '.join(TEAMS.measures)})"
    team_aggregates = named_columns(
        teams=collect_ordered_sql("struct(-total_events, team)", team_struct)
    )
    # Every metric row is a candidate in some leader category, so the leaders cover all matches with metrics.
    matches_df = left_join_all(
        collect_leaders_by_type(tables),
        "match_id",
        tables.teams.groupBy("match_id").agg(
            *named_columns(**TOTALS), *team_aggregates
        ),
        _collect_ranked_rows(top_players(tables.players), "rank", "top_players"),
        _collect_ranked_rows(top_intervals(tables.intervals), "rank", "top_intervals"),
        _collect_ranked_rows(get_starting_lineups(tables.lineups), "place", "lineups"),
    ).fillna(0, list(TOTALS))
    name_fields = {TEAMS: "team", PLAYERS: "player"}
    summary_sql = _summary_json_sql(
        ["teams", "top_players", "top_intervals", "lineups"]
    )
    return with_requested_matches(matches_df, requests_df).selectExpr(
        "match_id",
        "status",
        "events",
        "passes",
        "shots",
        "goals",
        "xg_total",
        *(
            f"leaders.{name}.{name_fields[grain]} AS {name}"
            for name, (grain, _) in LEADERS.items()
            if grain in name_fields
        ),
        "leaders.highest_intensity_interval.team AS busiest_team",
        "leaders.highest_intensity_interval.interval_start AS busiest_minute",
        f"IF(status = 'ok', {summary_sql}, NULL) AS summary",
    )


def build_compact_summary(tables: MetricTables) -> DataFrame:
    """Build a per-match summary that fits in a prompt: up to four teams, six players and five intervals.

    The three array columns list their names; ``payload`` adds their measures, the totals and the leaders.
    """
    matches_df = left_join_all(
        compute_leaders_and_totals(tables),
        "match_id",
        _collect_ranked_rows(
            top_n_per_group(tables.teams, ["match_id"], TEAM_ORDER, 4), "rank", "teams"
        ),
        _collect_ranked_rows(top_players(tables.players, 6), "rank", "players"),
        _collect_ranked_rows(top_intervals(tables.intervals, 5), "rank", "intervals"),
    )
    interval_label = filled(
        "{team} {start}-{end}",
        team="i.team",
        start="i.interval_start",
        end="i.interval_end",
    )
    return matches_df.selectExpr(
        "match_id",
        "coalesce(teams.team, array()) AS teams",
        "coalesce(players.player, array()) AS players",
        f"coalesce(transform(intervals, i -> {interval_label}), array()) AS intervals",
        f"{_summary_json_sql(['teams', 'players', 'intervals'])} AS payload",
    )
