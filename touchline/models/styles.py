"""Cluster team performances into playing styles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql import named_columns
from touchline.sources.scratch import materialize

NUM_STYLES = 4
MIN_PASSES = 20

# Directness, pass accuracy and pressing.
STYLE_FEATURES = {
    "high_share": "try_divide(count_if(is_pass = 1 AND pass_height = 'High'), sum(is_pass))",
    "completion_share": "try_divide(sum(is_successful_pass), sum(is_pass))",
    "pressure_share": "avg(is_pressure)",
}


def cluster_styles(
    scored_events: DataFrame, num_styles: int = NUM_STYLES, seed: int = 1
) -> DataFrame:
    """Compute the style features per team and match, and assign a ``style`` by k-means on their z-scores.

    Styles are numbered from least to most direct.
    """
    performances = materialize(
        scored_events.groupBy("match_id", "team")
        .agg(*named_columns(passes="sum(is_pass)", **STYLE_FEATURES))
        .filter(f"passes >= {MIN_PASSES}")
        .drop("passes")
    )
    moments = performances.selectExpr(
        *(
            f"struct(avg({feature}), stddev_pop({feature}))"
            for feature in STYLE_FEATURES
        )
    ).first()
    z_scores = [
        f"({feature} - {mean}D) / {stddev}D"
        for feature, (mean, stddev) in zip(STYLE_FEATURES, moments)
        if stddev
    ]
    if not z_scores:
        return performances.withColumn("style", F.lit(0))

    feature_vectors = performances.select(
        array_to_vector(F.expr(f"array({', '.join(z_scores)})")).alias("features")
    )
    model = KMeans(k=num_styles, seed=seed, maxIter=100, tol=1e-2).fit(feature_vectors)
    distances = (
        " + ".join(
            f"pow({z} - ({float(coordinate)}D), 2)"
            for z, coordinate in zip(z_scores, centroid)
        )
        for centroid in sorted(map(tuple, model.clusterCenters()))
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {style_id} AS style)"
        for style_id, distance in enumerate(distances)
    )
    return performances.selectExpr(
        "*", f"array_min(array({candidates})).style AS style"
    )
