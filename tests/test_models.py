"""Tests that the models beat constant baselines on holdout data and avoid data leakage."""

import os
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    archive,
    make_event,
    create_df,
    name,
    make_shot,
    collect_sorted,
)
from touchline.models.actions import (
    TRAIN_BEFORE,
    score_passes,
    score_shots,
    value_moves,
)
from touchline.models.positions import infer_position_groups
from touchline.models.styles import STYLE_FEATURES, cluster_styles
from touchline.operators.events import score_events
from touchline.plans import models


@pytest.fixture(scope="module")
def season():
    """Return the path of the only generated dataset with enough rows on both sides of the training cutoff."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


def log_loss(labels, probabilities):
    return -np.mean(np.where(labels, np.log(probabilities), np.log(1 - probabilities)))


@pytest.mark.parametrize(
    ("query", "label", "probability"),
    [
        (models.shot_goal_model, "is_goal", "p_goal"),
        (models.pass_completion_model, "completed", "p_complete"),
    ],
)
def test_classifiers_beat_base_rate_baseline(spark, season, query, label, probability):
    predictions = query(spark, season).toPandas()
    training = predictions[predictions.is_train]
    holdout = predictions[~predictions.is_train]
    assert (
        len(holdout) >= 500
        and predictions[probability].between(0, 1, inclusive="neither").all()
    )
    assert log_loss(holdout[label], holdout[probability]) <= 0.95 * log_loss(
        holdout[label], training[label].mean()
    )


def test_obv_model_beats_training_mean_baseline(spark, season):
    predictions = models.missing_obv_model(spark, season).toPandas()
    holdout = predictions[~predictions.is_train].dropna()
    training_mean = predictions[predictions.is_train].obv.mean()
    assert np.isfinite(predictions.predicted).all() and predictions.obv.isna().any()
    assert ((holdout.obv - holdout.predicted) ** 2).mean() <= 0.75 * (
        (holdout.obv - training_mean) ** 2
    ).mean()


def test_predicted_position_groups_agree_with_player_dimension(spark, season):
    predictions = models.position_group_model(spark, season).toPandas()
    labeled = predictions.dropna(subset="sheet_group")
    assert predictions.predicted_group.isin(labeled.sheet_group).all()
    assert (
        len(labeled) >= 100
        and (labeled.predicted_group == labeled.sheet_group).mean() >= 0.8
    )


def test_style_clusters_have_low_within_cluster_variance(spark, season):
    clusters = models.team_style_clusters(spark, season).toPandas()
    features = clusters[list(STYLE_FEATURES)].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    styles = clusters["style"].to_numpy()
    assert set(styles) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled_features[styles == style].mean(axis=0) for style in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == styles).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(styles)), styles].sum()
        <= 0.55 * (scaled_features**2).sum()
    )


def test_long_passes_get_low_completion_probability_despite_malformed_rows(spark):
    def make_pass(length, outcome=None, **fields):
        return make_event(
            location=[10.0, 40.0],
            pass_={"end_location": [10.0 + length, 40.0], "outcome": outcome},
            **fields,
        )

    holdout_fields = {"match_id": "later", "sent_at": TRAIN_BEFORE}
    training = [
        make_pass(length, name("Out") if length > 30 else None)
        for length in range(2, 60)
    ]
    malformed = [
        make_pass(1e300, name("Out")),
        make_event(location=[1.0]),
        make_event(location=[1.0, 1.0]),
    ]
    scored_df = score_passes(
        archive(
            spark,
            [
                make_pass(5, **holdout_fields),
                make_pass(55, **holdout_fields),
                *training,
                *malformed,
            ],
        )
    )
    (_, p_short), (_, p_long), *other_rows = collect_sorted(
        scored_df, "message_id", "p_complete"
    )
    assert (
        1 > p_short > 0.9 and 0 < p_long < 0.1 and len(other_rows) == len(training) + 1
    )


def test_obv_model_learns_linear_relationship_with_forward_distance(spark):
    def make_carry(start, end, **fields):
        return make_event(
            "Carry",
            location=[start, 30.0],
            carry={"end_location": [end, 30.0]},
            **fields,
        )

    x_coords = [float(x) for x in range(0, 121, 12)]
    training = [
        make_carry(start, end, obv_total_net=(end - start) / 1000)
        for start in x_coords
        for end in x_coords
    ]
    missing_obv_df = value_moves(
        archive(spark, [*training, make_carry(20.0, 70.0)])
    ).where("obv IS NULL")
    assert missing_obv_df.first().predicted == pytest.approx(0.05, abs=0.002)


def test_clustering_separates_four_synthetic_styles_without_pressure_events(spark):
    def generate_passes(match_id, team, num_high, num_incomplete):
        for n in range(20):
            pass_fields = {
                "height": name("High" if n < num_high else None),
                "outcome": name("Out" if n < num_incomplete else None),
            }
            yield make_event("Pass", team, match_id=match_id, pass_=pass_fields)

    team_profiles = {"A": (0, 0), "B": (0, 15), "C": (15, 0), "D": (15, 15)}
    events = [
        event
        for team, (num_high, num_incomplete) in team_profiles.items()
        for match in range(3)
        for event in generate_passes(str(match), team, num_high + match, num_incomplete)
    ]
    assignments = set(
        collect_sorted(
            cluster_styles(score_events(archive(spark, events))), "team", "style"
        )
    )
    assert len(assignments) == len({style for _, style in assignments}) == 4


def test_shot_model_ignores_holdout_labels_and_provider_xg(spark):
    def predict_goal_probabilities(outcome, xg):
        training = [
            make_shot("Goal" if x > 112 else "Saved", xg, location=[x, 40.0])
            for x in (90.0, 100.0, 113.0, 118.0)
        ]
        holdout_shot = make_shot(
            outcome,
            xg,
            location=[105.0, 40.0],
            match_id="later",
            sent_at=TRAIN_BEFORE + timedelta(days=1),
        )
        return collect_sorted(
            score_shots(archive(spark, [*training, holdout_shot])),
            "message_id",
            "round(p_goal, 9)",
        )

    assert predict_goal_probabilities("Goal", 0.9) == predict_goal_probabilities(
        "Saved", 0.1
    )


def test_models_fall_back_to_constants_with_insufficient_training_data(spark):
    carry = make_event("Carry", location=[1.0, 1.0], carry={"end_location": [9.0, 9.0]})
    events_df = archive(spark, [make_shot("Saved", location=[100.0, 40.0]), carry])
    assert (
        0 < score_shots(events_df).first().p_goal < 1
        and value_moves(events_df).first().predicted == 0
    )


def test_position_model_excludes_own_team_labels(spark):
    x_by_player = {"Back": 10.0, "Front": 110.0}
    events = [
        make_event("Pass", team, player, location=[x, 40.0])
        for team in "AB"
        for player, x in x_by_player.items()
    ] * 20
    player_rows = [
        ("Back", "A", "defender"),
        ("Front", "A", "forward"),
        ("Back", "B", "sweeper"),
        ("Front", "B", "striker"),
    ]
    players_df = create_df(
        spark, [(i, *row, None) for i, row in enumerate(player_rows)], "players"
    )
    predictions_df = infer_position_groups(
        score_events(archive(spark, events)), players_df
    )
    assert collect_sorted(predictions_df, "team", "player", "predicted_group") == [
        ("A", "Back", "sweeper"),
        ("A", "Front", "striker"),
        ("B", "Back", "defender"),
        ("B", "Front", "forward"),
    ]
