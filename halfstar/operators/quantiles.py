"""Exact interpolated quantiles without a global sort.

A quantile at fraction f is the linear interpolation at position 1 + (n - 1) f of
the ascending non-null values. The values at the needed ranks are found by
counting: when a value range holds few distinct values, its value counts are
collected (a bounded table); otherwise the range is cut into equal-width buckets,
the bucket holding each rank is found from the bucket counts, and the search
continues inside it. Every pass is a distributed aggregation, and what reaches the
driver is bounded by ``max_values`` or ``buckets`` rows, never by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_COLLECTED_VALUES = 100_000
BUCKETS = 4096


def _value_counts(x: DataFrame, lo: float, hi: float) -> list[tuple[float, int]]:
    rows = (
        x.where((F.col("x") >= F.lit(lo)) & (F.col("x") <= F.lit(hi)))
        .groupBy("x")
        .count()
        .orderBy("x")
        .collect()
    )
    return [(r["x"], r["count"]) for r in rows]


def _select_ranks(
    x: DataFrame,
    ranks: Sequence[int],
    lo: float,
    hi: float,
    below: int,
    distinct_hint: int,
    max_values: int,
    buckets: int,
) -> dict[int, float]:
    """Values at 1-based ``ranks`` of ``x``; all of them lie in ``[lo, hi]``, and
    ``below`` values are smaller than ``lo``."""
    if lo == hi:
        return {r: lo for r in ranks}
    if distinct_hint <= max_values:
        found: dict[int, float] = {}
        cum = below
        pending = sorted(set(ranks))
        for value, count in _value_counts(x, lo, hi):
            cum += count
            while pending and pending[0] <= cum:
                found[pending.pop(0)] = value
            if not pending:
                break
        return found
    width = (hi - lo) / buckets
    bucket = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)).cast("int")
    table = (
        x.where((F.col("x") >= F.lit(lo)) & (F.col("x") <= F.lit(hi)))
        .groupBy(bucket.alias("b"))
        .agg(
            F.count("*").alias("n"),
            F.min("x").alias("lo"),
            F.max("x").alias("hi"),
            F.approx_count_distinct("x").alias("d"),
        )
        .orderBy("b")
        .collect()
    )
    found = {}
    cum = below
    pending = sorted(set(ranks))
    for row in table:
        inside = [r for r in pending if r <= cum + row["n"]]
        if inside:
            if row["hi"] == hi and row["lo"] == lo:
                # Floating point could not split this range; settle it by value counts.
                found.update(_select_ranks(x, inside, lo, hi, cum, 0, max_values, buckets))
            else:
                found.update(
                    _select_ranks(x, inside, row["lo"], row["hi"], cum, row["d"], max_values, buckets)
                )
            pending = [r for r in pending if r not in inside]
        cum += row["n"]
        if not pending:
            break
    return found


def quantiles_from_counts(pairs: Sequence[tuple[float, int]], fractions: Sequence[float]) -> list[float | None]:
    """Interpolated quantiles from ascending (value, count) pairs."""
    n = sum(c for _, c in pairs)
    if n == 0:
        return [None for _ in fractions]
    out = []
    for f in fractions:
        p = 1 + (n - 1) * f
        lo_r, hi_r = math.floor(p), math.ceil(p)
        lo_v = hi_v = None
        cum = 0
        for value, count in pairs:
            cum += count
            if lo_v is None and cum >= lo_r:
                lo_v = value
            if cum >= hi_r:
                hi_v = value
                break
        out.append(lo_v + (p - lo_r) * (hi_v - lo_v))
    return out


def exact_quantiles(
    df: DataFrame,
    column: str,
    fractions: Sequence[float],
    max_values: int = MAX_COLLECTED_VALUES,
    buckets: int = BUCKETS,
) -> tuple[list[float | None], dict]:
    """Exact interpolated quantiles of ``column`` at ``fractions``.

    Returns the quantiles (None when the column has no values) and the summary
    statistics gathered on the way: ``n``, ``min``, ``max``, ``mean`` and ``n_null``.
    """
    x = df.select(F.col(column).cast("double").alias("x"))
    stats = x.agg(
        F.count("x").alias("n"),
        F.count("*").alias("rows"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.avg("x").alias("mean"),
        F.approx_count_distinct("x").alias("d"),
    ).first()
    info = {
        "n": stats["n"],
        "n_null": stats["rows"] - stats["n"],
        "min": stats["min"],
        "max": stats["max"],
        "mean": stats["mean"],
    }
    n = stats["n"]
    if n == 0:
        return [None for _ in fractions], info
    positions = [1 + (n - 1) * f for f in fractions]
    ranks = sorted({math.floor(p) for p in positions} | {math.ceil(p) for p in positions})
    nonnull = x.where(F.col("x").isNotNull())
    values = _select_ranks(nonnull, ranks, stats["min"], stats["max"], 0, stats["d"], max_values, buckets)
    out = []
    for p in positions:
        lo_v = values[math.floor(p)]
        hi_v = values[math.ceil(p)]
        out.append(lo_v + (p - math.floor(p)) * (hi_v - lo_v))
    return out, info


def lower_median(df: DataFrame, column: str) -> float | None:
    """The value at position ceil(n / 2) of the n values of ``column`` in ascending order."""
    x = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = x.agg(F.count("x"), F.min("x"), F.max("x"), F.approx_count_distinct("x")).first()
    n, low, high, distinct = stats
    if n == 0:
        return None
    rank = (n + 1) // 2
    return _select_ranks(x, [rank], low, high, 0, distinct, MAX_COLLECTED_VALUES, BUCKETS)[rank]


def exact_quantiles_many(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    max_values: int = MAX_COLLECTED_VALUES,
    buckets: int = BUCKETS,
) -> dict[str, tuple[list[float | None], dict]]:
    """``exact_quantiles`` for several columns with shared passes.

    One aggregation gathers every column's statistics; one more counts values of
    all columns with few distinct values together. Only columns with many
    distinct values need the bucket search, column by column.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            F.avg(x).alias(f"m{i}"),
            F.approx_count_distinct(x).alias(f"d{i}"),
        ]
    stats = df.agg(F.count(F.lit(1)).alias("rows"), *aggs).first()
    out: dict[str, tuple[list[float | None], dict]] = {}
    small = []
    for i, c in enumerate(columns):
        info = {
            "n": stats[f"n{i}"],
            "n_null": stats["rows"] - stats[f"n{i}"],
            "min": stats[f"lo{i}"],
            "max": stats[f"hi{i}"],
            "mean": stats[f"m{i}"],
        }
        if info["n"] == 0:
            out[c] = ([None for _ in fractions], info)
        elif stats[f"d{i}"] <= max_values:
            small.append((i, c, info))
        else:
            x = df.select(F.col(c).cast("double").alias("x")).where(F.col("x").isNotNull())
            positions = [1 + (info["n"] - 1) * f for f in fractions]
            ranks = sorted({math.floor(p) for p in positions} | {math.ceil(p) for p in positions})
            values = _select_ranks(x, ranks, info["min"], info["max"], 0, stats[f"d{i}"], max_values, buckets)
            out[c] = (
                [values[math.floor(p)] + (p - math.floor(p)) * (values[math.ceil(p)] - values[math.floor(p)]) for p in positions],
                info,
            )
    if small:
        pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("x")) for i, c, _ in small]))
        counts: dict[int, list[tuple[float, int]]] = {i: [] for i, _, _ in small}
        rows = (
            df.select(pairs.alias("p"))
            .where(F.col("p.x").isNotNull())
            .groupBy(F.col("p.i").alias("i"), F.col("p.x").alias("x"))
            .count()
            .collect()
        )
        for r in rows:
            counts[r["i"]].append((r["x"], r["count"]))
        for i, c, info in small:
            out[c] = (quantiles_from_counts(sorted(counts[i]), fractions), info)
    return out
