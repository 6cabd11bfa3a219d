"""Errors of the additive model at many penalties, and in several fits, from two passes.

The model is that of ``effects``. Fitting it once per penalty would take the ratings through
every stage each time. Here ratings are dealt by user once and written as one row per user.
A movie's effect follows from one sum and one count at any penalty, and a user's from the
ratings in their row, so neither is ever stored per penalty. The first pass sums what these
leave for genres, years and months; the second sums what genres and years take from months,
and the errors of the ratings to be scored before months, from which those after months
follow. What Spark's driver holds grows with the catalog, not with the ratings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.effects import (
    BROADCAST_BYTES,
    FACTORS,
    GENRES,
    ITEM,
    MONTH,
    USER,
    YEAR,
    EffectModel,
    EffectTable,
    Factor,
)
from halfstar.operators.ranking import ordered_position
from halfstar.sources.storage import checkpointed, gathered, written

ENTRY = ("item_id", "genres", "release_year")
#: Ratings that a task works on at a time, each with a number per penalty.
_AT_ONCE = 1 << 15
#: Ratings that a task sorts by user, few enough to stay in memory.
_SORTED_AT_ONCE = 1 << 21


@dataclass
class _Level:
    """A factor's levels: the one of each cell, and how many ratings each fit has of them."""

    of_cell: np.ndarray
    n: np.ndarray


def _coded(column: pa.ChunkedArray, counts: np.ndarray) -> tuple[pa.Array, _Level]:
    coded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    codes = coded.indices.to_numpy()
    return coded.dictionary, _Level(codes, _summed(codes, counts))


@dataclass(frozen=True)
class PenaltyFits:
    """``errors``: rows (part, position, penalty, sse, n_scored, n_missing), unclamped.
    ``model(penalty, fit)`` gives one of the fitted models; it equals a separate fit."""

    errors: DataFrame
    model: Callable[..., EffectModel]


def _summed(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Per fit the sum of ``values`` over the cells of each level."""
    return np.stack([np.bincount(codes, v, codes.max(initial=-1) + 1) for v in values])


def _by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per user from rows that are sorted by user. A batch's last user may go on in
    the next one, so it waits for that."""

    def rows(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        offsets = pa.array(np.append(starts, table.num_rows).astype(np.int32))
        users = table[0].take(pa.array(starts)).combine_chunks()
        lists = [pa.ListArray.from_arrays(offsets, table[c].combine_chunks()) for c in table.column_names[1:]]
        return pa.RecordBatch.from_arrays([users, *lists], names=table.column_names)

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        user = batch.column(0)
        if waiting and waiting[-1].column(0)[-1].as_py() != user[0].as_py():
            yield rows(pa.Table.from_batches(waiting), np.array([0]))
            waiting = []
        codes = user.dictionary_encode(null_encoding="encode").indices.to_numpy()
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        if len(starts) > 1:
            if waiting:
                yield rows(pa.Table.from_batches([*waiting, batch.slice(0, int(starts[1]))]), np.array([0]))
                starts = starts[1:]
            first, last = int(starts[0]), int(starts[-1])
            if last > first:
                yield rows(pa.Table.from_batches([batch.slice(first, last - first)]), starts[:-1] - first)
            waiting = [batch.slice(last)]
        else:
            waiting.append(batch)
    if waiting:
        yield rows(pa.Table.from_batches(waiting), np.array([0]))


def dealt_by_user(rows: DataFrame, n_rows: int) -> DataFrame:
    """One row per user, written once, with the list of each other column of ``rows``, whose
    first column is ``user_id``."""
    n_tasks = max(rows.sparkSession.sparkContext.defaultParallelism, int(n_rows) // _SORTED_AT_ONCE)
    dealt = rows.repartition(n_tasks, "user_id").sortWithinPartitions("user_id")
    lists = ", ".join(f"{name} array<{kind}>" for name, kind in rows.dtypes[1:])
    return written(dealt.mapInArrow(_by_user, f"user_id long, {lists}"), "user-ratings", "zstd")


def _add_by(codes: np.ndarray, values: np.ndarray, out: np.ndarray) -> None:
    """Add each row of ``values`` to the row of ``out`` that its code names."""
    if len(codes):
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        out[codes[starts]] += np.add.reduceat(values[order], starts, axis=0)


def fit_penalties(
    rows: DataFrame, penalties: Sequence[float], fits: Sequence[Sequence[int]], scored: dict[int, int]
) -> PenaltyFits:
    """Fit the model at each penalty and score ratings that it has not learnt from.

    ``rows`` has the factors' columns, ``rating`` and ``part``, a number from 0. ``fits[f]``
    lists the parts that the f-th fit learns from, and ``scored`` names the fit that scores a
    part; it may be empty. A rating is missing where one of its levels is absent from that fit. Null is a level
    of its own, and repeated rows count each time.
    """
    spark = rows.sparkSession
    penalty = np.array(penalties, float)
    n_parts = max([*scored, *(part for f in fits for part in f)]) + 1
    learns = np.array([[part in f for part in range(n_parts)] for f in fits])
    numbers = [F.count_if(F.col("part") == k).alias(f"n{k}") for k in range(n_parts)]
    totals = [F.sum(F.when(F.col("part") == k, F.col("rating")).otherwise(0.0)).alias(f"s{k}") for k in range(n_parts)]
    cells = ordered_position(gathered(rows).groupBy(*ENTRY).agg(*numbers, *totals), [F.col(c) for c in ENTRY], "cell")
    cells = checkpointed(cells.withColumn("cell", (F.col("cell") - 1).cast("int")))
    entries = cells.sort("cell").toArrow()
    seasons = rows.groupBy("rating_month").agg(*numbers).sort("rating_month").toArrow()

    def per_fit(table: pa.Table, letter: str) -> np.ndarray:
        return learns.astype(float) @ np.stack([table[f"{letter}{k}"].to_numpy() for k in range(n_parts)])

    counts, sums = per_fit(entries, "n"), per_fit(entries, "s")
    if not counts.sum(axis=1).all():
        raise ValueError("a fit has no ratings")
    means = sums.sum(axis=1) / counts.sum(axis=1)
    (items, item), (genre_names, genre), (year_values, year) = (_coded(entries[c], counts) for c in ENTRY)
    above = _summed(item.of_cell, sums - means[:, None] * counts)
    of_month = per_fit(seasons, "n")
    n_genres, n_years, n_months = genre.n.shape[1], year.n.shape[1], of_month.shape[1]

    same = None
    for c in ENTRY:
        equal = rows[c].eqNullSafe(cells[c])
        same = equal if same is None else same & equal
    side = cells.select(*ENTRY, "cell")
    placed = rows.join(F.broadcast(side) if entries.num_rows * 128 <= BROADCAST_BYTES else side, same)
    months = spark.createDataFrame(
        pa.table({"_month": seasons["rating_month"], "month": np.arange(n_months, dtype=np.int32)})
    )
    placed = placed.join(F.broadcast(months), placed["rating_month"].eqNullSafe(months["_month"]))
    dealt = placed.select("user_id", "cell", "month", F.col("part").cast("int").alias("part"), F.col("rating").cast("double").alias("rating"))
    n_rows = sum(entries[f"n{k}"].to_numpy().sum() for k in range(n_parts))
    users = dealt_by_user(dealt, n_rows)
    known = spark.sparkContext.broadcast((item, genre.of_cell, year.of_cell, above))

    def summed(work: Callable, size: int) -> np.ndarray:
        """The sum over all users of what ``work`` adds to ``size`` rows of a number per penalty."""
        names = [f"v{i}" for i in range(len(penalty))]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item, genre_of, year_of, above = known.value
            out = np.zeros((size, len(penalty)))
            for batch in batches:
                if not batch.num_rows:
                    continue
                at = pc.list_parent_indices(batch.column("cell")).to_numpy()
                cell, month, part, rating = (pc.list_flatten(batch.column(i)).to_numpy() for i in range(1, 5))
                for f in range(len(fits)):

                    def left(own: np.ndarray) -> np.ndarray:
                        """What the mean and the movies leave of some ratings."""
                        i = item.of_cell[cell[own]]
                        with np.errstate(divide="ignore", invalid="ignore"):
                            effect = above[f, i][:, None] / (item.n[f, i][:, None] + penalty)
                        return (rating[own] - means[f])[:, None] - effect

                    learnt = np.flatnonzero(learns[f, part])
                    n = np.bincount(at[learnt], minlength=batch.num_rows)
                    user = np.zeros((batch.num_rows, len(penalty)))
                    for start in range(0, len(learnt), _AT_ONCE):
                        own = learnt[start : start + _AT_ONCE]
                        _add_by(at[own], left(own), user)
                    user /= np.maximum(n, 1)[:, None] + penalty * (n > 0)[:, None]
                    work(f, learnt, left, user, n, at, genre_of[cell], year_of[cell], month, part, item.n[f, item.of_cell[cell]], out)
            found = np.flatnonzero(out.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, out[found].T)], names=["level", *names])

        found = gathered(users).mapInArrow(run, "level long, " + ", ".join(f"{v} double" for v in names))
        found = found.groupBy("level").agg(*[F.expr(f"sum({v}) AS {v}") for v in names]).toArrow()
        out = np.zeros((size, len(penalty)))
        out[found["level"].to_numpy()] = np.stack([found[v].to_numpy() for v in names], axis=1)
        return out

    n_levels = n_genres + n_years + n_months

    def leave(f, learnt, left, user, n, at, genres, years, month, part, n_item, out) -> None:
        for start in range(0, len(learnt), _AT_ONCE):
            own = learnt[start : start + _AT_ONCE]
            rest = left(own) - user[at[own]]
            first = f * n_levels
            for codes, size in ((genres, n_genres), (years, n_years), (month, n_months)):
                _add_by(codes[own], rest, out[first : first + size])
                first += size

    rest = summed(leave, len(fits) * n_levels).reshape(len(fits), n_levels, -1)
    by_genre, by_year, by_month = np.split(rest, [n_genres, n_genres + n_years], axis=1)

    def effects(rest: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(n[..., None] > 0, rest / np.maximum(n[..., None] + penalty, 1e-300), 0.0)

    genre_effects = effects(by_genre, genre.n)
    for f in range(len(fits)):
        for i in range(len(penalty)):
            by_year[f, :, i] -= np.bincount(year.of_cell, counts[f] * genre_effects[f, genre.of_cell, i], n_years)
    year_effects = effects(by_year, year.n)
    later = spark.sparkContext.broadcast((genre_effects, year_effects, genre.n, year.n))

    # Rows of a fit: what genres and years take from each month. Rows of a part: its errors
    # before months and how many there are, by month, then the sum of their squares.
    first_part, per_part = len(fits) * n_months, 2 * n_months + 1

    def score(f, learnt, left, user, n, at, genres, years, month, part, n_item, out) -> None:
        genre_effects, year_effects, n_genre, n_year = later.value
        for start in range(0, len(learnt), _AT_ONCE):
            own = learnt[start : start + _AT_ONCE]
            taken = genre_effects[f, genres[own]] + year_effects[f, years[own]]
            _add_by(month[own], taken, out[f * n_months : (f + 1) * n_months])
        present = (n_item > 0) & (n[at] > 0) & (n_genre[f, genres] > 0) & (n_year[f, years] > 0) & (of_month[f, month] > 0)
        for k in [k for k, by in scored.items() if by == f]:
            mine, first = np.flatnonzero(present & (part == k)), first_part + k * per_part
            out[first + n_months : first + 2 * n_months] += np.bincount(month[mine], minlength=n_months)[:, None]
            for start in range(0, len(mine), _AT_ONCE):
                own = mine[start : start + _AT_ONCE]
                error = left(own) - user[at[own]] - genre_effects[f, genres[own]] - year_effects[f, years[own]]
                _add_by(month[own], error, out[first : first + n_months])
                out[first + 2 * n_months] += np.einsum("ij,ij->j", error, error)

    found = summed(score, first_part + n_parts * per_part)
    month_effects = effects(by_month - found[:first_part].reshape(by_month.shape), of_month)
    result = []
    for k, f in scored.items():
        errors, n, squares = np.split(found[first_part + k * per_part :][:per_part], [n_months, 2 * n_months])
        sse = squares[0] + (month_effects[f] * (month_effects[f] * n - 2 * errors)).sum(axis=0)
        n_scored, n_all = int(n[:, 0].sum()), int(sum(entries[f"n{k}"].to_numpy()))
        for i, p in enumerate(penalty):
            result.append((k, i, float(p), max(float(sse[i]), 0.0) if n_scored else None, n_scored, n_all - n_scored))
    later.destroy()

    def model(at_penalty: float, fit: int = 0) -> EffectModel:
        at = penalty.tolist().index(at_penalty)

        def user_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item, _, _, above = known.value
            for batch in batches:
                part, rating, cell = (pc.list_flatten(batch.column(c)).to_numpy() for c in ("part", "rating", "cell"))
                learnt = learns[fit, part]
                user, i = pc.list_parent_indices(batch.column("cell")).to_numpy()[learnt], item.of_cell[cell[learnt]]
                left = rating[learnt] - means[fit] - above[fit, i] / (item.n[fit, i] + at_penalty)
                n = np.bincount(user, minlength=batch.num_rows)
                own = np.flatnonzero(n)
                effect = np.bincount(user, left, batch.num_rows)[own] / (n[own] + at_penalty)
                columns = [batch.column("user_id").take(pa.array(own)), pa.array(effect), pa.array(n[own])]
                yield pa.RecordBatch.from_arrays(columns, names=["_k", "effect", "n"])

        def table(factor: Factor, values: pa.Array, effect: np.ndarray, n: np.ndarray) -> EffectTable:
            own = np.flatnonzero(n)
            columns = {"_k": values.take(pa.array(own)), "effect": effect[own], "n": n[own].astype(np.int64)}
            return EffectTable(factor, spark.createDataFrame(pa.table(columns)), len(own), len(own) * 128 <= BROADCAST_BYTES)

        n_users = users.count()
        of_items = above[fit] / np.maximum(item.n[fit] + at_penalty, 1e-300)
        tables = (
            table(ITEM, items, of_items, item.n[fit]),
            EffectTable(USER, users.mapInArrow(user_effects, "_k long, effect double, n long"), n_users, n_users * 40 <= BROADCAST_BYTES),
            table(GENRES, genre_names, genre_effects[fit, :, at], genre.n[fit]),
            table(YEAR, year_values, year_effects[fit, :, at], year.n[fit]),
            table(MONTH, seasons["rating_month"].combine_chunks(), month_effects[fit, :, at], of_month[fit]),
        )
        return EffectModel(float(means[fit]), at_penalty, tables, FACTORS)

    schema = "part int, position int, penalty double, sse double, n_scored bigint, n_missing bigint"
    return PenaltyFits(spark.createDataFrame(result, schema), model)
