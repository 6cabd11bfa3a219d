"""Recommendation lists over made-up ratings, with a ranking too long to broadcast whole."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from halfstar.operators.recommend import first_gaps, rank_items, recommend


def test_first_gaps(spark):
    draw = random.Random(1)
    rows = [(sorted(draw.sample(range(1, 40), draw.randint(0, 39))),) for _ in range(200)]
    df = spark.createDataFrame(rows, "p array<bigint>").select("p", first_gaps(F.col("p"), 5).alias("gaps"))
    for row in df.collect():
        assert row.gaps == [n for n in range(1, 60) if n not in set(row.p)][:5]


def test_lists_skip_rated_items(spark):
    draw = random.Random(2)
    items = [(i, draw.randint(0, 5)) for i in range(1, 31)]
    rated = [(u, draw.randint(1, 31)) for u in range(20) for _ in range(draw.randint(0, 60))]
    rated += [(99, i) for i in range(1, 31)] + [(98, 31)] * 5  # one user rated everything, one nothing listed
    ranking = rank_items(spark.createDataFrame(items, "item_id long, score int"), [F.desc("score"), F.asc("item_id")])
    users = [(u,) for u in [*range(20), 98, 99]] * 2
    ratings = spark.createDataFrame(rated, "user_id long, item_id long")
    lists = recommend(ranking, spark.createDataFrame(users, "user_id long"), ratings, k=4, broadcast_places=7)
    got = {}
    for row in lists.orderBy("user_id", "rank").collect():
        got.setdefault(row.user_id, []).append(row.item_id)
        assert row["rank"] == len(got[row.user_id])
    order = [i for i, _ in sorted(items, key=lambda x: (-x[1], x[0]))]
    for user in [*range(20), 98, 99]:
        own = {i for u, i in rated if u == user}
        assert got.get(user, []) == [i for i in order if i not in own][:4]
