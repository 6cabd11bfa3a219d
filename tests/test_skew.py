"""Hot keys and hot copies: one movie, one user and one group of identical rows
each hold about a third of the ratings (made-up rows)."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.operators.effects import Factor, fit_effects
from halfstar.operators.split import holdout_flags

RATINGS = "user_id bigint, item_id bigint, rating double, rated_at bigint"


def skewed_rows():
    rows = []
    for k in range(600):
        rows.append((1_000 + k % 97, 1, float(1 + k % 10) / 2, 10_000 + k))  # the hot movie
        rows.append((1, 2 + k % 53, float(1 + (k * 3) % 10) / 2, 20_000 + k))  # the hot user
        rows.append((7, 7, 4.0, 123))  # copies of one rating
    for k in range(200):
        rows.append((2_000 + k, 100 + k % 11, float(1 + (k * 7) % 10) / 2, 30_000 + k))
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.createDataFrame(skewed_rows(), RATINGS).repartition(5)


def test_holdout_quotas_and_rows_survive_skew(skewed):
    flagged = holdout_flags(skewed, 0.1, 1).cache()
    got = Counter((r["user_id"], r["item_id"], r["rating"], r["rated_at"]) for r in flagged.collect())
    assert got == Counter(skewed_rows())
    for r in flagged.groupBy("stratum").agg(F.count("*").alias("n"), F.count_if("held").alias("h")).collect():
        assert r["h"] == math.ceil(r["n"] * 0.1)


def test_effects_match_brute_force_under_skew(skewed):
    factors = (Factor("item", "item_id"), Factor("user", "user_id"))
    model = fit_effects(skewed, factors, 2.5)
    pdf = pd.DataFrame(skewed_rows(), columns=["user_id", "item_id", "rating", "rated_at"])
    mu = pdf.rating.mean()
    item = (pdf.rating - mu).groupby(pdf.item_id).sum() / (pdf.groupby("item_id").size() + 2.5)
    res = pdf.rating - mu - pdf.item_id.map(item)
    user = res.groupby(pdf.user_id).sum() / (pdf.groupby("user_id").size() + 2.5)
    got_item = {r["_k"]: r["effect"] for r in model.tables[0].df.collect()}
    got_user = {r["_k"]: r["effect"] for r in model.tables[1].df.collect()}
    assert model.mean == pytest.approx(mu)
    assert got_item == pytest.approx(item.to_dict())
    assert got_user == pytest.approx(user.to_dict())
