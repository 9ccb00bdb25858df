"""Team activity profiles by event type and pitch zone. Each function takes scored events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.numbers import rounded_sum
from touchline.functions.pitch import zone
from touchline.functions.sql import named_columns
from touchline.operators.enrichment import with_description


def zone_profile(scored: DataFrame, glossary: DataFrame) -> DataFrame:
    """Compute the count and share of each team's events per match and third of the pitch."""
    counts = scored.groupBy(
        "match_id", "team", *named_columns(zone="location_zone")
    ).agg(*named_columns(events="count(*)"))
    shares = counts.selectExpr(
        "*", "events / sum(events) OVER (PARTITION BY match_id, team) AS share"
    )
    return with_description(shares, glossary, "zone").drop("catalogued")


def event_type_profile(scored: DataFrame, glossary: DataFrame) -> DataFrame:
    """Count events and distinct matches per team and event type."""
    counts = scored.groupBy("team", "event_type").agg(
        *named_columns(events="count(*)", matches="count(DISTINCT match_id)")
    )
    return with_description(counts, glossary, "event_type", ignore_case=True)


def zone_progression(scored: DataFrame) -> DataFrame:
    """Aggregate each team's passes and carries by start and end third, with completions and on-ball value."""
    return (
        scored.filter("event_type IN ('pass', 'carry')")
        .groupBy(
            "team",
            "event_type",
            *named_columns(from_zone="location_zone", to_zone=zone("end_x")),
        )
        .agg(
            *named_columns(
                moves="count(*)",
                completed="sum(is_carry + is_successful_pass)",
                obv=rounded_sum("obv_total_net"),
            )
        )
    )
