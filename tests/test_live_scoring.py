"""Live scoring gives what the model predicts in a batch, for made-up messages."""

from __future__ import annotations

import pytest

from halfstar.operators.catalog import enrich, with_features
from halfstar.operators.effects import FACTORS, fit_effects
from halfstar.streaming import scoring


def test_scores_equal_the_model_and_broadcast_few_levels(spark, monkeypatch):
    movies = spark.createDataFrame([(1, "A (1990)", "Drama"), (2, "B (1991)", None)], "item_id long, title string, genres string")
    rows = [(u, 1 + u % 2, float(1 + u % 5), 1_000_000_000 + u * 2_000_000) for u in range(40)]
    ratings = with_features(enrich(spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at long"), movies))
    model = fit_effects(ratings, FACTORS, 1.0)
    messages = ratings.select("user_id", "item_id", "rating", "rated_at")
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", 20 * scoring.EFFECT_BYTES)  # users are too many
    scored, effects = scoring.score_messages(messages, movies, model.effect_rows())
    got = {r.user_id: r.p for r in scored.select("user_id", (effects + model.mean).alias("p")).collect()}
    want = {r.user_id: r.prediction for r in model.predict(ratings).collect()}
    assert got == pytest.approx(want)
