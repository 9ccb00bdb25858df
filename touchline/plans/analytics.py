"""Match analytics queries over the full event archive.

Queries that track match progression use the latest version of each event. Volume queries count
every valid message, consistent with the metric tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import (
    chances,
    flow,
    identity,
    passing,
    profiles,
    ratings,
    season,
    sketches,
    threat,
)
from touchline.operators.events import (
    MOVE_END_COLUMNS,
    clean_events,
    get_latest_events,
    score_events,
)
from touchline.plans.inputs import archive
from touchline.sources.scratch import create_scratch_folder
from touchline.sources.stored import StoredTable
from touchline.sources.tables import read_table


def zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by match, team and pitch zone, with zone descriptions from the glossary."""
    glossary = read_table(spark, data_dir, "catalog_entries")
    return profiles.zone_profile(score_events(archive(spark, data_dir)), glossary)


def event_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's events by type, with event type descriptions from the glossary."""
    glossary = read_table(spark, data_dir, "catalog_entries")
    return profiles.event_type_profile(score_events(archive(spark, data_dir)), glossary)


def zone_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's ball progression between the thirds of the pitch."""
    return profiles.zone_progression(score_events(archive(spark, data_dir)))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the league table from all match results."""
    return season.standings(get_latest_events(archive(spark, data_dir)))


def expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's win, draw and loss probabilities per match from both teams' shots."""
    return chances.expected_points(get_latest_events(archive(spark, data_dir)))


def formation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate head-to-head results by starting formation."""
    return season.formation_results(
        get_latest_events(archive(spark, data_dir), formation="tactics.formation")
    )


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form over a rolling five-match window."""
    return season.rolling_form(
        score_events(archive(spark, data_dir), sent_at="sent_at")
    )


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's players across all matches, with their offensive and defensive workloads."""
    return season.player_totals(score_events(archive(spark, data_dir)))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Colley rating, which adjusts for opponent strength."""
    return ratings.colley_ratings(get_latest_events(archive(spark, data_dir)))


def possession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the start, progression and outcome of each possession."""
    return flow.possession_chains(get_latest_events(archive(spark, data_dir)))


def xg_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each match's running score and cumulative expected goals (xG) after every chance."""
    return flow.xg_timeline(get_latest_events(archive(spark, data_dir)))


def pressure_regains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often pressure regains possession within five seconds, by team and zone."""
    return flow.pressure_regains(get_latest_events(archive(spark, data_dir)))


def peak_intensity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's most active five-minute window per match, at one-second resolution."""
    return flow.peak_windows(get_latest_events(archive(spark, data_dir)))


def expected_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passer's expected assists (xA) from the shots they set up."""
    return passing.expected_assists(
        get_latest_events(
            archive(spark, data_dir), key_pass_id="trim(shot.key_pass_id)"
        )
    )


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each match's passer-to-recipient network, with pass counts and origin locations."""
    return passing.pass_network(get_latest_events(archive(spark, data_dir)))


def pass_network_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player centrality in each team's pass network."""
    return passing.centrality(score_events(archive(spark, data_dir)))


def expected_threat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected threat (xT) per pitch cell: the probability of scoring within ten actions."""
    return threat.expected_threat(
        score_events(archive(spark, data_dir), **MOVE_END_COLUMNS)
    )


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve player identities by grouping name variants and IDs that refer to the same player."""
    return identity.identity_groups(clean_events(archive(spark, data_dir)))


def approx_team_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches per team and use them to estimate distinct event and player counts."""
    sketch_table = StoredTable(
        spark,
        create_scratch_folder(spark, "sketches"),
        sketches.MONTHLY_SKETCHES_SCHEMA,
        key=["team", "month"],
    )
    sketch_table.replace(
        sketches.monthly_sketches(
            clean_events(archive(spark, data_dir), sent_at="sent_at")
        )
    )
    return sketches.distinct_estimates(sketch_table.read())


def approx_pass_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pass length quantiles per team."""
    return sketches.pass_length_quantiles(clean_events(archive(spark, data_dir)))
