"""Approximate aggregations using fixed-size sketches, for queries that would otherwise shuffle every event."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.sql import named_columns
from touchline.functions.times import format_utc_month

MONTHLY_SKETCHES_SCHEMA = (
    "team string, month string, messages bigint, events binary, players binary"
)
ALL_MONTHS = "all"

# 2^14 HyperLogLog buckets give a standard error of 0.8 %.
_BUCKET_BITS = 14

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
PASS_LENGTH_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def monthly_sketches(clean: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of distinct events and players per team and month of ``sent_at``."""
    return clean.groupBy("team", *named_columns(month=format_utc_month("sent_at"))).agg(
        *named_columns(
            messages="count(*)",
            events=f"hll_sketch_agg(xxhash64(match_id, event_id), {_BUCKET_BITS})",
            players=f"hll_sketch_agg(IF(player IS NULL, NULL, xxhash64(player)), {_BUCKET_BITS})",
        )
    )


def _estimate_cardinality(sketch: str) -> str:
    """Estimate the distinct count. The self-union makes the estimate independent of insertion order."""
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate each team's distinct counts per month, and across all months by merging the sketches."""
    merged = sketches.groupBy("team").agg(
        *named_columns(
            month=f"'{ALL_MONTHS}'",
            messages="sum(messages)",
            events="hll_union_agg(events)",
            players="hll_union_agg(players)",
        )
    )
    return sketches.unionByName(merged).selectExpr(
        "team",
        "month",
        "messages",
        f"{_estimate_cardinality('events')} AS distinct_events",
        f"{_estimate_cardinality('players')} AS distinct_players",
    )


def pass_length_quantiles(clean: DataFrame) -> DataFrame:
    """Compute each team's pass count and approximate pass length quantiles, excluding null lengths."""
    probabilities = ", ".join(map(str, PASS_LENGTH_QUANTILES.values()))
    quantiles = (
        f"percentile_approx(pass_length, array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    return (
        clean.filter("event_type = 'pass' AND pass_length IS NOT NULL")
        .groupBy("team")
        .agg(*named_columns(passes="count(*)", quantiles=quantiles))
        .selectExpr(
            "team",
            "passes",
            *(
                f"quantiles[{i}] AS {name}"
                for i, name in enumerate(PASS_LENGTH_QUANTILES)
            ),
        )
    )
