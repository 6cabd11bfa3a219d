"""All effects of the additive model fit together, as a penalized least-squares problem.

The one-pass fit settles each factor before it sees the next. Here the effects minimize ::

    sum over rows of (rating - mean - the row's effects)^2 + penalty * sum of effects^2

together. Users are by far the most levels, but once the other effects are given, a user's
best effect is a plain mean. So only the other factors are searched for, by conjugate
gradients, and users follow from them. Each step is one pass over the ratings, kept as one
row per user; the searched vectors grow with the catalog, not with the ratings, and are
held by Spark's driver.

The search ends on a proof: the loss is at most ``|r|^2 / penalty`` above its minimum,
where r is what the normal equations still lack.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.catalog import with_texts
from halfstar.operators.effects import BROADCAST_BYTES, FACTORS, USER, EffectModel, EffectTable
from halfstar.operators.ranking import ordered_position
from halfstar.operators.tuning import dealt_by_user
from halfstar.sources.storage import checkpointed, gathered

#: How far above the minimum the loss may be, as a share of it.
TOLERANCE = 2e-4
MOST_STEPS = 200


def conjugate_gradients(
    apply: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    precondition: Callable[[np.ndarray], np.ndarray],
    good_enough: Callable[[np.ndarray, np.ndarray], bool],
) -> np.ndarray:
    """Solve ``apply(x) = target`` until ``good_enough(x, target - apply(x))``."""
    x, rest = np.zeros_like(target), target.copy()
    direction = near = precondition(rest)
    for _ in range(MOST_STEPS):
        if good_enough(x, rest):
            return x
        image = apply(direction)
        size = rest @ near
        step = size / (direction @ image)
        x, rest = x + step * direction, rest - step * image
        near = precondition(rest)
        direction = near + (rest @ near) / size * direction
    raise ArithmeticError(f"no solution within {MOST_STEPS} steps")


class _Levels:
    """The levels of all factors but the users: those that come together in a rating form a
    cell, such as a movie with its genres and year, or a month."""

    def __init__(self, groups: list[pa.Table]):
        """``groups``: cells with their factors' columns and the number of ratings ``n``."""
        self.values: dict[str, pa.Array] = {}
        self.cells: dict[str, tuple[int, np.ndarray]] = {}  # first cell, and each cell's level
        self.starts, self.size, first = {}, 0, 0
        for table in groups:
            for name in table.column_names[:-1]:
                coded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
                self.values[name], self.starts[name] = coded.dictionary, self.size
                self.cells[name] = (first, coded.indices.to_numpy() + self.size)
                self.size += len(coded.dictionary)
            first += table.num_rows
        self.counts = np.concatenate([t["n"].to_numpy() for t in groups]).astype(float)

    def spread(self, x: np.ndarray) -> np.ndarray:
        """The sum of its levels' effects for each cell."""
        out = np.zeros(len(self.counts))
        for first, levels in self.cells.values():
            out[first : first + len(levels)] += x[levels]
        return out

    def gather(self, cells: np.ndarray) -> np.ndarray:
        """The sum over its cells for each level."""
        out = np.zeros(self.size)
        for first, levels in self.cells.values():
            out += np.bincount(levels, cells[first : first + len(levels)], self.size)
        return out


def _placed(rows: DataFrame, cells: DataFrame, n_cells: int) -> DataFrame:
    """Each rating with its user, the number of its cell and its month."""
    same = None
    for key in [c for c in cells.columns if c != "cell"]:
        equal = rows[key].eqNullSafe(cells[key])
        same = equal if same is None else same & equal
    placed = rows.join(F.broadcast(cells) if n_cells * 128 <= BROADCAST_BYTES else cells, same)
    return placed.select("user_id", F.col("cell").cast("int"), "rating_month", F.col("rating").cast("double"))


def _users(batches: Iterator[pa.RecordBatch], months: pa.Array) -> Iterator[tuple]:
    """Per batch: its users, each rating's place among them, cell, place in ``months`` and
    value, and how many ratings each user has."""
    for batch in batches:
        if batch.num_rows:
            at = pc.list_parent_indices(batch.column("cell")).to_numpy()
            cell, month, rating = (pc.list_flatten(batch.column(c)) for c in ("cell", "rating_month", "rating"))
            month = pc.index_in(month, value_set=months).to_numpy()
            count = np.bincount(at, minlength=batch.num_rows)
            yield batch.column("user_id"), at, cell.to_numpy(), month, rating.to_numpy(), count


def fit_joint_effects(
    rows: DataFrame,
    penalty: float,
    mean: float | None = None,
    tolerance: float = TOLERANCE,
    entries: DataFrame | None = None,
) -> EffectModel:
    """Fit the effects of movie, user, genres, release year and rating month together.

    ``rows`` has the factors' columns and ``rating``; ``mean`` (of all ratings unless
    given) stays fixed and ``penalty`` must be positive. The loss is at most
    ``1 + tolerance`` times its minimum. Null is a level of its own, and repeated rows count
    each time. With ``entries``, a table of catalog entries, ``rows`` need only name theirs by
    ``item_id`` and ``entry``.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    spark = rows.sparkSession
    side = ["item_id", "genres", "release_year"]
    keys = side if entries is None else ["item_id", "entry"]
    rating = F.col("rating").cast("double")
    numbers = [F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares"), F.count(F.lit(1)).alias("n")]
    cells = ordered_position(gathered(rows).groupBy(*keys).agg(*numbers), [F.col(c) for c in keys], "cell")
    cells = checkpointed(cells.withColumn("cell", F.col("cell") - 1))
    named = (cells if entries is None else with_texts(cells, entries)).sort("cell").toArrow()
    n_cells = named.num_rows
    n_rows, total, squares = (pc.sum(named[c]).as_py() or 0 for c in ("n", "total", "squares"))
    if mean is None:
        if not n_rows:
            raise ValueError("the fit table has no ratings")
        mean = total / n_rows
    users = dealt_by_user(_placed(rows, cells.select(*keys, "cell"), n_cells), n_rows)
    seasons = users.select(F.explode("rating_month").alias("rating_month")).groupBy("rating_month")
    seasons = seasons.agg(F.count(F.lit(1)).alias("n")).sort("rating_month").toArrow()
    levels = _Levels([named.select([*side, "n"]), seasons])
    months = seasons["rating_month"].combine_chunks()

    def summed(effects: np.ndarray | None) -> tuple[np.ndarray, float]:
        """For each cell and month, the sum over its ratings of what is left of the given
        effects (of the ratings themselves when None) after each user's share is taken; and
        how much these shares take off the sum of squares."""
        shared = spark.sparkContext.broadcast(effects)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros(len(levels.counts) + 1)
            for users, at, cell, month, rating, count in _users(batches, months):
                value = rating - mean if shared.value is None else shared.value[cell] + shared.value[n_cells + month]
                of_user = np.bincount(at, value, len(users))
                share = of_user / (count + penalty)
                value = value - share[at]
                np.add.at(out, cell, value)
                out[n_cells:-1] += np.bincount(month, value, len(months))
                out[-1] += of_user @ share
            found = np.flatnonzero(out)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(out[found])], names=["cell", "value"])

        sums = gathered(users).mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        shared.destroy()
        result = np.zeros(len(levels.counts) + 1)
        result[sums["cell"].to_numpy()] = sums["value"].to_numpy()
        return result[:-1], result[-1]

    # Without users the problem is as small as the catalog, so it is solved outright to point
    # each step the right way. Movies again follow from the rest: left in, they would let a
    # genre's effect and those of its movies cancel out, which takes a search very long.
    n_items = len(levels.values["item_id"])
    movies = levels.gather(levels.counts)[:n_items] + penalty
    of_movies = np.zeros(len(levels.counts))
    of_movies[:n_cells] = levels.counts[:n_cells] / movies[levels.cells["item_id"][1]]
    diagonal = levels.gather(levels.counts * (1 - of_movies))[n_items:] + penalty

    def normal(movie: np.ndarray, others: np.ndarray) -> np.ndarray:
        x = np.concatenate([movie, others])
        return levels.gather(levels.counts * levels.spread(x)) + penalty * x

    def without_users(rest: np.ndarray) -> np.ndarray:
        def apply(others: np.ndarray) -> np.ndarray:
            image = normal(np.zeros(n_items), others)
            return image[n_items:] - normal(image[:n_items] / movies, np.zeros_like(others))[n_items:]

        lacking = rest[n_items:] - normal(rest[:n_items] / movies, np.zeros(len(rest) - n_items))[n_items:]
        enough = 1e-16 * (lacking @ (lacking / diagonal))
        others = conjugate_gradients(apply, lacking, lambda r: r / diagonal, lambda _, r: r @ (r / diagonal) <= enough)
        return np.concatenate([(rest[:n_items] - normal(np.zeros(n_items), others)[:n_items]) / movies, others])

    left, taken = summed(None)
    target = levels.gather(left)
    start = squares - 2 * mean * total + n_rows * mean**2 - taken

    def close(x: np.ndarray, rest: np.ndarray) -> bool:
        loss, above = start - x @ (target + rest), rest @ rest / penalty
        return above <= tolerance * (loss - above)

    x = conjugate_gradients(lambda p: levels.gather(summed(levels.spread(p))[0]) + penalty * p, target, without_users, close)

    effects = spark.sparkContext.broadcast(levels.spread(x))

    def user_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users, at, cell, month, rating, count in _users(batches, months):
            left = np.bincount(at, rating - mean - effects.value[cell] - effects.value[n_cells + month], len(users))
            columns = [users, pa.array(left / (count + penalty)), pa.array(count.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["_k", "effect", "n"])

    counts = levels.gather(levels.counts).astype(np.int64)
    tables = []
    for factor in FACTORS:
        if factor == USER:
            table = checkpointed(users.mapInArrow(user_effects, "_k long, effect double, n long"))
            n = table.count()
        else:
            values, first = levels.values[factor.column], levels.starts[factor.column]
            n = len(values)
            own = slice(first, first + n)
            table = spark.createDataFrame(pa.table({"_k": values, "effect": x[own], "n": counts[own]}))
        tables.append(EffectTable(factor, table, n, n * 128 <= BROADCAST_BYTES))
    return EffectModel(mean, penalty, tuple(tables), FACTORS)
