"""Seeded, rating-stratified holdouts with exact quotas, and coverage filters.

A holdout H(p, s) cuts the ratings into up to four strata at the exact quartiles
of the rating, orders each stratum by the hex md5 of ``'s:user_id:item_id:rated_at'``
and then the rating, and holds out the first ``ceil(n * p)`` of its n rows.

Ranking a whole stratum would put a quarter of the data into one task. Instead,
one aggregation counts rows per (rating value, hash prefix); from that small
table come the exact quartiles and, per stratum, the prefix that straddles the
quota. A straddling prefix that is still large is narrowed by counting longer
prefixes inside it. Only the final prefix is ranked, and only at the level of
distinct (hash, rating) groups, so a row copied a million times is one group.
Every other row is flagged by comparing its hash with the boundary, a map-only
pass. The result depends only on the rows, never on their order or partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.operators.quantiles import exact_quantiles, quantiles_from_counts
from halfstar.sources.storage import checkpointed

HASH_KEY_COLUMNS = ("user_id", "item_id", "rated_at")
FIRST_PREFIX = 2
REFINE_STEP = 4
BOUNDARY_ROWS = 1 << 21
HASH_LENGTH = 32
START_LENGTH = 7
MAX_COUNT_ROWS = 1 << 15


@dataclass(frozen=True)
class Boundary:
    stratum: int
    hash: str
    rating: float
    take: int
    copies: int


def stratum_expr(rating: Column, quartiles: list[float]) -> Column:
    """Number of i in 1..3 with rating > q_i and q_i > q_(i-1); 0 when there are no values."""
    expr = F.lit(0)
    for i in (1, 2, 3):
        if quartiles[i] is not None and quartiles[i - 1] is not None and quartiles[i] > quartiles[i - 1]:
            expr = expr + F.when(rating > F.lit(quartiles[i]), 1).otherwise(0)
    return expr.cast("int")


def _stratum_of(value: float, quartiles: list[float]) -> int:
    return sum(1 for i in (1, 2, 3) if quartiles[i] > quartiles[i - 1] and value > quartiles[i])


def row_hash(seed: int, columns: tuple[str, ...] = HASH_KEY_COLUMNS) -> Column:
    """Lower-case hex md5 of ``'seed:c1:c2:...'``; a null value is left out with its colon."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in columns]))


def hash_start(seed: int, columns: tuple[str, ...] = HASH_KEY_COLUMNS) -> Column:
    """The first digits of ``row_hash`` as an int. It takes a quarter of a whole hash's space
    and decides all comparisons but those of a few rows."""
    return F.conv(F.substring(row_hash(seed, columns), 1, START_LENGTH), 16, 10).cast("int")


def _straddle(counts: dict[str, int], before: int, quota: int) -> tuple[str, int, int] | None:
    """The prefix whose rows contain rank ``quota`` and the rows before it."""
    for prefix in sorted(counts):
        n = counts[prefix]
        if before < quota <= before + n:
            return prefix, before, n
        before += n
    return None


def holdout_flags(
    df: DataFrame,
    fraction: float,
    seed: int,
    rating: str = "rating",
    hash_columns: tuple[str, ...] = HASH_KEY_COLUMNS,
) -> DataFrame:
    """Add ``stratum`` (int) and ``held`` (boolean) to every row of ``df``.

    Each stratum holds out exactly ``ceil(n * fraction)`` of its n rows. Ratings
    must not be null.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    # A caller that reads the rows several times may store ``hash_start`` beforehand as
    # ``_start`` (with the same seed and columns). Whole hashes are then only worked out for
    # rows that it does not decide.
    stored = "_start" in df.columns
    keyed = df if stored else df.withColumn("_h", row_hash(seed, hash_columns))
    first = F.shiftright("_start", 4 * (START_LENGTH - FIRST_PREFIX)) if stored else F.substring("_h", 1, FIRST_PREFIX)

    def text(prefix: int | str) -> str:
        return f"{prefix:0{FIRST_PREFIX}x}" if stored else prefix

    def near(prefixes: list[str]) -> DataFrame:
        """Rows with their whole hashes, at least those that begin with one of ``prefixes``."""
        if not stored:
            return keyed
        cond = F.lit(False)
        for start in (prefix[:START_LENGTH] for prefix in prefixes):
            low, high = (int(start.ljust(START_LENGTH, digit), 16) for digit in "0f")
            cond = cond | F.col("_start").between(low, high)
        return keyed.where(cond).withColumn("_h", row_hash(seed, hash_columns))

    # One pass counts rows per (rating value, hash prefix): enough for the exact
    # quartiles and for every stratum's prefix counts when ratings take few values.
    rows = (
        keyed.groupBy(F.col(rating).alias("_r"), first.alias("_p"))
        .agg(F.count(F.lit(1)).alias("n"))
        .limit(MAX_COUNT_ROWS + 1)
        .collect()
    )
    if len(rows) <= MAX_COUNT_ROWS:
        by_value: dict[float, int] = {}
        for r in rows:
            by_value[r["_r"]] = by_value.get(r["_r"], 0) + r["n"]
        quartiles = quantiles_from_counts(sorted(by_value.items()), [0.0, 0.25, 0.5, 0.75])
        prefix_counts: dict[int, dict[str, int]] = {}
        if quartiles[0] is not None:
            for r in rows:
                s = _stratum_of(r["_r"], quartiles)
                bucket = prefix_counts.setdefault(s, {})
                bucket[text(r["_p"])] = bucket.get(text(r["_p"]), 0) + r["n"]
    else:
        quartiles, _ = exact_quantiles(df, rating, [0.0, 0.25, 0.5, 0.75])
        prefix_counts = {}
        for r in (
            keyed.groupBy(stratum_expr(F.col(rating), quartiles).alias("s"), first.alias("_p"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        ):
            prefix_counts.setdefault(r["s"], {})[text(r["_p"])] = r["n"]
    keyed = keyed.withColumn("stratum", stratum_expr(F.col(rating), quartiles))
    if quartiles[0] is None:
        return keyed.withColumn("held", F.lit(False)).drop("_h", "_start")

    quotas = {s: math.ceil(sum(c.values()) * float(fraction)) for s, c in prefix_counts.items()}
    straddles = {}
    for s, counts in prefix_counts.items():
        found = _straddle(counts, 0, quotas[s])
        if found:
            straddles[s] = found
    # Narrow a straddling prefix until it is small enough to rank its rows. A whole hash can't
    # be narrowed: its rows are copies, which are ranked as one group.
    while wide := {s: v for s, v in straddles.items() if v[2] > BOUNDARY_ROWS and len(v[0]) < HASH_LENGTH}:
        length = min(len(next(iter(wide.values()))[0]) + REFINE_STEP, HASH_LENGTH)
        cond = None
        for s, (prefix, _, _) in wide.items():
            c = (F.col("stratum") == F.lit(s)) & F.col("_h").startswith(prefix)
            cond = c if cond is None else (cond | c)
        sub: dict[int, dict[str, int]] = {}
        for r in (
            near([prefix for prefix, _, _ in wide.values()])
            .where(cond)
            .groupBy("stratum", F.substring("_h", 1, length).alias("_p"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        ):
            sub.setdefault(r["stratum"], {})[r["_p"]] = r["n"]
        for s, (_, before, _) in wide.items():
            straddles[s] = _straddle(sub[s], before, quotas[s])

    cond = F.lit(False)
    for s, (prefix, _, _) in straddles.items():
        cond = cond | ((F.col("stratum") == F.lit(s)) & F.col("_h").startswith(prefix))
    straddling = near([v[0] for v in straddles.values()]).where(cond)
    if stored:
        straddling = checkpointed(straddling)
    boundaries = {b.stratum: b for b in _find_boundaries(straddling, straddles, quotas, rating)}
    strata = range(4)

    def lookup(values):
        return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("stratum") + 1)

    decided = None
    if stored:
        # The start of a hash decides all rows but those that share the boundary's. These few
        # are among the straddling ones, whose whole hashes are known, so that reading the
        # flags of the others again and again takes no more than comparing two numbers.
        bound_start = lookup([int(boundaries[s].hash[:START_LENGTH], 16) if s in boundaries else None for s in strata])
        undecided = F.coalesce(F.col("_start") == bound_start, F.lit(False))
        below = F.coalesce(F.col("_start") < bound_start, F.lit(False))
        decided = keyed.where(~undecided).withColumn("held", below).drop("_start")
        keyed = straddling.where(undecided)
    bound_hash = lookup([boundaries[s].hash if s in boundaries else None for s in strata])
    bound_rating = lookup([float(boundaries[s].rating) if s in boundaries else None for s in strata])
    whole = lookup([boundaries[s].take >= boundaries[s].copies if s in boundaries else None for s in strata])
    h, r = F.col("_h"), F.col(rating)
    at = (h == bound_hash) & (r == bound_rating)
    held = (h < bound_hash) | ((h == bound_hash) & (r < bound_rating)) | (at & whole)
    held = F.coalesce(held, F.lit(False))
    flagged = keyed.withColumn("held", held)
    partial = [b for b in boundaries.values() if b.take < b.copies]
    if partial:
        is_partial = F.coalesce(at & ~whole, F.lit(False))
        rest = flagged.where(~is_partial)
        flagged = rest.unionByName(_hold_some_copies(flagged.where(is_partial), partial))
    flagged = flagged.drop("_h", "_start")
    return flagged if decided is None else decided.unionByName(flagged)


def _find_boundaries(
    straddling: DataFrame, straddles: dict[int, tuple[str, int, int]], quotas: dict[int, int], rating: str
) -> list[Boundary]:
    """Rank the distinct (hash, rating) groups of each straddling prefix's rows and return
    the group holding each stratum's last held row."""
    if not straddles:
        return []
    offset_col = F.lit(0).cast("long")
    quota_col = F.lit(0).cast("long")
    for s, (_, before, _) in straddles.items():
        in_s = F.col("stratum") == F.lit(s)
        offset_col = F.when(in_s, F.lit(before)).otherwise(offset_col)
        quota_col = F.when(in_s, F.lit(quotas[s])).otherwise(quota_col)
    groups = straddling.groupBy("stratum", "_h", F.col(rating).alias("_r")).agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy("stratum").orderBy("_h", "_r").rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        groups.withColumn("start", offset_col + F.coalesce(F.sum("c").over(running), F.lit(0)))
        .withColumn("quota", quota_col)
        .where((F.col("start") < F.col("quota")) & (F.col("quota") <= F.col("start") + F.col("c")))
        .select("stratum", "_h", "_r", "c", (F.col("quota") - F.col("start")).alias("take"))
        .collect()
    )
    return [Boundary(r["stratum"], r["_h"], r["_r"], r["take"], r["c"]) for r in rows]


def _hold_some_copies(tied: DataFrame, partial: list[Boundary]) -> DataFrame:
    """Hold exactly ``take`` rows of each boundary group of identical hash and rating.

    The group's rows are interchangeable, so which of them are held does not
    change the result. They are materialized once so that per-partition counts
    stay consistent, then the quota is spread over partitions by running offsets;
    no task ever ranks more than one input partition.
    """
    tied = checkpointed(tied.withColumn("_pid", F.spark_partition_id()))
    per_part = tied.groupBy("stratum", "_pid").agg(F.count("*").alias("_pn"))
    run = Window.partitionBy("stratum").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_off", F.coalesce(F.sum("_pn").over(run), F.lit(0)))
    take = F.lit(0).cast("long")
    for b in partial:
        take = F.when(F.col("stratum") == F.lit(b.stratum), F.lit(b.take)).otherwise(take)
    order_cols = [c for c in tied.columns if c not in ("held", "_pid")]
    local = Window.partitionBy("stratum", "_pid").orderBy(*order_cols)
    return (
        tied.join(F.broadcast(per_part.select("stratum", "_pid", "_off")), ["stratum", "_pid"])
        .withColumn("held", (F.col("_off") + F.row_number().over(local)) <= take)
        .drop("_pid", "_off")
    )


def coverage_flags(held: DataFrame, kept: DataFrame, keys: tuple[str, ...] = ("item_id", "user_id")) -> DataFrame:
    """Add ``<key>_known`` to each held-out row: whether its key occurs in ``kept``."""
    out = held
    for key in keys:
        known = kept.select(F.col(key).alias("_known_key")).distinct().withColumn(f"{key}_known", F.lit(True))
        out = out.join(known, out[key].eqNullSafe(known["_known_key"]), "left").drop("_known_key")
        out = out.withColumn(f"{key}_known", F.coalesce(F.col(f"{key}_known"), F.lit(False)))
    return out
