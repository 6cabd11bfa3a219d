"""Top lists per user from one ranking that all users share.

In an additive model a user's own effect shifts all of their scores alike, so every user
would rank the items in the same order. The items are ranked once, and a user's list is
the first places of that ranking that they have not rated: no table of users by items is
ever built, and what is shuffled is one place number per rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.ranking import ordered_position
from halfstar.sources.storage import checkpointed

#: The first places of the ranking, which nearly all lists are made of, are broadcast; a
#: place takes some 40 bytes.
BROADCAST_PLACES = 1_000_000


def rank_items(items: DataFrame, order: list[Column]) -> DataFrame:
    """``items`` with their 1-based ``position`` in ``order``, written once."""
    return checkpointed(ordered_position(items, order))


def first_gaps(positions: Column, k: int) -> Column:
    """The first ``k`` positions from 1 on that are missing in the sorted array
    ``positions``, which holds each at most once."""
    # As many places before the j-th rated one are free as its number exceeds j - 1 by 1.
    free_before = F.transform(positions, lambda p, j: p - j - 1)
    near = F.filter(free_before, lambda n: n < k)
    return F.transform(
        F.sequence(F.lit(1), F.lit(k)), lambda n: n + F.size(F.filter(near, lambda free: free < n))
    )


def _at(rows: DataFrame, ranking: DataFrame, key: str, broadcast_places: int) -> DataFrame:
    """Join ``rows`` to the first places of the ranking by broadcast, to others by shuffle."""
    head = rows.join(F.broadcast(ranking.where(F.col("position") <= broadcast_places)), key)
    if ranking.count() <= broadcast_places:
        return head
    return head.unionByName(rows.join(ranking.where(F.col("position") > broadcast_places), key))


def recommend(
    ranking: DataFrame,
    users: DataFrame,
    rated: DataFrame,
    k: int = 10,
    broadcast_places: int = BROADCAST_PLACES,
) -> DataFrame:
    """The first ``k`` items of ``ranking`` (item_id, position, ...) that each of ``users``
    has no row for in ``rated`` (user_id, item_id): one row per user and ``rank`` from 1.

    Repeated rows change nothing; users who rated the same items get the same lists.
    """
    places = _at(rated.select("user_id", "item_id"), ranking.select("item_id", "position"), "item_id", broadcast_places)
    own = places.groupBy("user_id").agg(F.sort_array(F.collect_set("position")).alias("positions"))
    lists = users.select("user_id").distinct().join(own, "user_id", "left").select(
        "user_id", F.posexplode(first_gaps(F.coalesce("positions", F.array().cast("array<bigint>")), k)).alias("rank", "position")
    )
    return _at(lists.withColumn("rank", (F.col("rank") + 1).cast("long")), ranking, "position", broadcast_places)


def list_quality(lists: DataFrame, liked: DataFrame, k: int = 10) -> DataFrame:
    """How well ``lists`` (user_id, rank, item_id) find the distinct ``liked`` (user_id,
    item_id): n_users with a liked item, hit_rate, recall and ndcg, null without users."""
    gain = 1 / F.log2(F.col("rank") + 1)
    found = liked.join(lists.select("user_id", "item_id", "rank"), ["user_id", "item_id"], "left")
    per_user = found.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("rank").alias("hits"), F.coalesce(F.sum(gain), F.lit(0.0)).alias("gain")
    )
    best = F.lit(0.0)
    for place in range(k, 0, -1):
        best = best + F.when(F.col("n") >= place, 1 / F.log2(F.lit(place + 1.0))).otherwise(0.0)
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
        F.avg(F.col("hits") / F.col("n")).alias("recall"),
        F.avg(F.col("gain") / best).alias("ndcg"),
    )
