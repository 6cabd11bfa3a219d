"""Additive effect models fit in one forward pass.

For ordered factors k1..kK and a penalty p::

    mu         = mean(rating)
    b_j(level) = sum over the level's rows of (rating - mu - b_1 - ... - b_(j-1)) / (n + p)
    prediction = mu + b_1 + ... + b_K

Each stage is one ``groupBy`` with partial aggregation, so a movie holding a
tenth of all ratings is summed map-side before any shuffle. The ratings are read for
the factors up to the one with the most levels, and once more to sum them by the levels
of all later ones, which then follow from these sums. Each effect table is
written once to the shared checkpoint folder. A table is broadcast only when its estimated size (levels
counted up front by one approximate pass) is under a byte budget; otherwise it
is joined by a shuffle that adaptive execution can split when skewed, and the
running residual frame is written out after that join so later stages do not
repeat it.

Null is a level of its own and matches only null (null-safe joins). A level that
is absent from the fit gives a null effect, and so a null prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.sources.storage import checkpointed, written

BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Factor:
    name: str
    column: str


ITEM = Factor("item", "item_id")
USER = Factor("user", "user_id")
GENRES = Factor("genres", "genres")
YEAR = Factor("year", "release_year")
MONTH = Factor("month", "rating_month")
FACTORS = (ITEM, USER, GENRES, YEAR, MONTH)


@dataclass(frozen=True)
class EffectTable:
    """One factor's effects: columns ``_k`` (the level), ``effect`` and ``n``."""

    factor: Factor
    df: DataFrame
    rows: int
    broadcast: bool


def _row_bytes(key_type: T.DataType, width: int) -> int:
    key = 64 if isinstance(key_type, T.StringType) else 16
    return key + 16 + 8 * width


def _finish_table(factor: Factor, df: DataFrame, width: int, budget: int, levels: int) -> EffectTable:
    """Write the effect table once. Later stages and scoring read a small table
    with a short plan instead of recomputing (or re-planning) the stages before it."""
    key_type = df.schema["_k"].dataType
    return EffectTable(factor, checkpointed(df), levels, levels * _row_bytes(key_type, width) <= budget)


@dataclass(frozen=True)
class FitStats:
    """Mean rating of a fit table and the estimated number of levels per factor column."""

    mean: float | None
    levels: dict[str, int]


def fit_stats(df: DataFrame, columns: Sequence[str], rating: str = "rating") -> FitStats:
    """One pass: the mean rating and an estimate (within a few percent) of each
    column's distinct values, which sizes the effect tables before they exist."""
    row = df.agg(
        F.avg(rating).alias("_mean"),
        *[F.approx_count_distinct(c).alias(f"_d{i}") for i, c in enumerate(columns)],
    ).first()
    # Null is a level too, and the estimate can fall short by a few percent.
    levels = {c: int(row[f"_d{i}"] * 1.25) + 1 for i, c in enumerate(columns)}
    return FitStats(row["_mean"], levels)


def attach(df: DataFrame, table: EffectTable, column: str, out: str) -> DataFrame:
    """Left-join ``table``'s effect onto ``df[column]`` as ``out``, null matching null."""
    side = table.df.select("_k", F.col("effect").alias(out))
    if table.broadcast:
        side = F.broadcast(side)
    return df.join(side, df[column].eqNullSafe(side["_k"]), "left").drop("_k")


@dataclass
class EffectModel:
    mean: float
    penalty: float
    tables: tuple[EffectTable, ...]
    factors: tuple[Factor, ...] = field(default=())

    def with_effects(self, df: DataFrame, upto: int | None = None, prefix: str = "e_") -> DataFrame:
        """Attach the first ``upto`` effects as columns ``<prefix><factor>``."""
        out = df
        for table in self.tables[: len(self.tables) if upto is None else upto]:
            out = attach(out, table, table.factor.column, prefix + table.factor.name)
        return out

    def prediction(self, upto: int | None = None, prefix: str = "e_") -> Column:
        expr = F.lit(self.mean)
        for table in self.tables[: len(self.tables) if upto is None else upto]:
            expr = expr + F.col(prefix + table.factor.name)
        return expr

    def predict(self, df: DataFrame, column: str = "prediction", upto: int | None = None) -> DataFrame:
        """``df`` with ``column`` = mean plus the first ``upto`` effects (all by default)."""
        with_e = self.with_effects(df, upto)
        names = ["e_" + t.factor.name for t in self.tables[: len(self.tables) if upto is None else upto]]
        return with_e.withColumn(column, self.prediction(upto)).drop(*names)

    def effect_rows(self) -> DataFrame:
        """One row per (factor, level) plus a ``mean`` row: factor, level, effect, n."""
        parts = [
            t.df.select(
                F.lit(t.factor.name).alias("factor"),
                F.col("_k").cast("string").alias("level"),
                F.col("effect").cast("double").alias("effect"),
                F.col("n").cast("long").alias("n"),
            )
            for t in self.tables
        ]
        first = self.tables[0].df
        n_all = first.agg(F.sum("n")).first()[0]
        mean_row = first.sparkSession.createDataFrame(
            [("mean", None, float(self.mean), int(n_all or 0))],
            "factor string, level string, effect double, n bigint",
        )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.unionByName(mean_row)


def fit_effects(
    fit_df: DataFrame,
    factors: Sequence[Factor] = FACTORS,
    penalty: float = 0.0,
    rating: str = "rating",
    mean: float | None = None,
    residual_terms: dict[str, Sequence[str]] | None = None,
    sources: dict[str, DataFrame] | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    stats: FitStats | None = None,
) -> EffectModel:
    """Fit the effects of ``factors`` in order, one stage each.

    ``mean`` overrides the fit table's mean. ``residual_terms[name]`` lists the
    earlier factors whose effects stage ``name`` subtracts (all earlier ones by
    default). ``sources[name]`` fits stage ``name`` on another table, using the
    effects already fit. ``stats`` are ``fit_stats`` when known: the fit table's mean, and
    the levels of tables that hold at least the rows that are fit.
    """
    if penalty < 0:
        raise ValueError("penalty must not be negative")
    factors = tuple(factors)
    sources = sources or {}
    residual_terms = residual_terms or {}
    if stats is None:
        stats = fit_stats(fit_df, [f.column for f in factors if f.name not in sources], rating)
    levels = dict(stats.levels)
    for f in factors:
        if f.column not in levels:
            levels.update(fit_stats(sources[f.name], [f.column], rating).levels)
    if mean is None:
        mean = stats.mean
    if mean is None:
        raise ValueError("the fit table has no ratings")
    needed = [rating] + [f.column for f in factors]
    tables: list[EffectTable] = []
    frames: dict[int, tuple[DataFrame, set[str]]] = {}
    last = factors.index(max(factors, key=lambda f: levels[f.column]))
    later = [f.column for f in factors[last + 1 :]]
    sums: dict[tuple, DataFrame] = {}

    def left(of: Column, names: Sequence[str], count: Column | float = 1.0) -> Column:
        for name in names:
            of = of - F.col("e_" + name) * count
        return of

    for j, factor in enumerate(factors):
        src = sources.get(factor.name, fit_df)
        terms = residual_terms.get(factor.name, [t.factor.name for t in tables])
        first = [t for t in tables[: last + 1] if t.factor.name in terms]
        names = tuple(t.factor.name for t in first)
        if j <= last or (id(src), names) not in sums:
            frame, attached = frames.get(id(src), (src.select(*[c for c in needed if c in src.columns]), set()))
            for t in first:
                if t.factor.name not in attached:
                    frame = attach(frame, t, t.factor.column, "e_" + t.factor.name)
                    attached = attached | {t.factor.name}
                    if not t.broadcast and j <= last:
                        frame = written(frame, "ratings-with-effects")
            frames[id(src)] = (frame, attached)
            rest = left(F.col(rating) - F.lit(mean), names)
            columns = [factor.column] if j <= last else [c for c in later if c in src.columns]
            summed = frame.groupBy(*columns).agg(
                F.sum(rest).alias("_rest"), F.count(rest).alias("_m"), F.count(F.lit(1)).alias("n")
            )
            if j > last:
                summed = sums[id(src), names] = checkpointed(summed)
        if j > last:
            summed = sums[id(src), names]
            others = [t for t in tables[last + 1 :] if t.factor.name in terms]
            for t in others:
                summed = attach(summed, t, t.factor.column, "e_" + t.factor.name)
            rest = left(F.col("_rest"), [t.factor.name for t in others], F.col("_m"))
            summed = summed.groupBy(factor.column).agg(F.sum(rest).alias("_rest"), F.sum("n").alias("n"))
        effect = F.col("_rest") / (F.col("n") + F.lit(float(penalty)))
        effects = summed.select(F.col(factor.column).alias("_k"), effect.alias("effect"), "n")
        tables.append(_finish_table(factor, effects, 1, broadcast_bytes, levels[factor.column]))
    return EffectModel(float(mean), float(penalty), tuple(tables), factors)


@dataclass(frozen=True)
class SweepTable(EffectTable):
    """One factor's effects in several fits: columns ``e0``, ``e1`` ... of ``df``, null where
    a fit had no rows of a level.

    Ratings are joined to ``source``, by its columns ``_key`` and ``_null`` (see
    ``_key_columns``). ``terms`` gives each fit's effect as SQL text over the columns of
    ``source``, which are few where all fits follow from the same sums.
    """

    source: DataFrame
    terms: tuple[str, ...]

    @property
    def wide(self) -> bool:
        return len(self.source.columns) > 4


def _key_columns(column: str, key_type: T.DataType) -> list[Column]:
    """A level as two columns that are never null. Rows grouped by them can be joined by them
    as they lie, which a null-safe comparison of the level itself would not allow."""
    return [
        F.coalesce(F.col(column), F.lit("0").cast(key_type)).alias("_key"),
        F.col(column).isNull().alias("_null"),
    ]


def _join_sweep(rows: DataFrame, table: SweepTable) -> tuple[DataFrame, list[str]]:
    """``rows`` with the columns of ``table.source``, and the text of each fit's effect."""
    column, mark = table.factor.column, f"_{table.factor.name}_"
    own = [c for c in table.source.columns if c not in ("_key", "_null")]
    side = table.source.select("_key", "_null", *[F.col(c).alias(mark + c) for c in own])
    if table.broadcast:
        side = F.broadcast(side)
    keyed = rows.select("*", *_key_columns(column, rows.schema[column].dataType))
    return keyed.join(side, ["_key", "_null"], "left").drop("_key", "_null"), [t.format(t=mark) for t in table.terms]


@dataclass
class SweepModel:
    """Several fits of one model at once."""

    means: tuple[float | None, ...]
    penalties: tuple[float, ...]
    tables: tuple[SweepTable, ...]

    def model_at(self, penalty: float) -> EffectModel:
        """The model at one penalty of the grid; it equals a separate fit at that penalty."""
        i = self.penalties.index(float(penalty))
        tables = []
        for t in self.tables:
            narrow = t.df.select("_k", F.col(f"e{i}").alias("effect"), "n")
            fits = t.rows * _row_bytes(t.df.schema["_k"].dataType, 1) <= BROADCAST_BYTES
            tables.append(EffectTable(t.factor, narrow, t.rows, fits))
        return EffectModel(self.means[i], float(penalty), tuple(tables), tuple(t.factor for t in self.tables))

    def predictions(self, df: DataFrame, prefix: str = "p") -> DataFrame:
        """``df`` with one prediction column ``<prefix><i>`` per fit.

        Tables that need a shuffle are joined first, those with few columns before the
        others, so that rows are narrow when they are shuffled. The effects of a wide table
        are folded into the running predictions as soon as it is joined, so the plan stays
        under the field limit of whole-stage code generation.
        """
        out = df
        running = [_double(mean) for mean in self.means]
        order = sorted(self.tables, key=lambda t: (t.broadcast, t.wide))
        for t in order:
            out, terms = _join_sweep(out, t)
            running = [f"{p} + {e}" for p, e in zip(running, terms)]
            if t.wide or t is order[-1]:
                out = out.select(*df.columns, *[F.expr(f"{p} AS {prefix}{i}") for i, p in enumerate(running)])
                running = [f"{prefix}{i}" for i in range(len(running))]
        return out

    def prediction_of(self, df: DataFrame, fit: str, column: str = "prediction") -> DataFrame:
        """``df`` with the prediction of one fit per row: the one whose number ``df[fit]`` holds."""
        means = F.expr(f"array({', '.join(_double(m) for m in self.means)})")
        out = df.withColumn(column, F.get(means, F.col(fit)))
        for t in sorted(self.tables, key=lambda t: t.broadcast):
            joined, terms = _join_sweep(out, t)
            out = joined.select(*df.columns, F.expr(f"{column} + get(array({', '.join(terms)}), {fit})").alias(column))
        return out


def _double(x: float | None) -> str:
    """A number as SQL text. Wide expressions are written as text, which is much faster to
    hand to Spark than columns built piece by piece."""
    return "CAST(NULL AS DOUBLE)" if x is None else f"{float(x)!r}D"


def fit_effect_grid(
    fit_df: DataFrame,
    penalties: Sequence[float],
    factors: Sequence[Factor] = FACTORS,
    rating: str = "rating",
    broadcast_bytes: int = BROADCAST_BYTES,
    stats: FitStats | None = None,
    within: Sequence[Column] | None = None,
) -> SweepModel:
    """Fit the model at every penalty of ``penalties`` together.

    ``within[i]`` restricts the i-th fit to some of the rows. Every fit equals a separate
    one of its rows at its penalty.

    No rating is shuffled with the residuals of all fits. The first factor's effects follow
    from one sum and one count per level, whatever the penalty, so ratings carry these two.
    One factor, such as users, has by far the most levels: ratings are dealt by it once,
    and its effects are worked out where its ratings lie, each time they are needed, and
    never stored. All later factors are summed in one pass; what they take from each other
    is summed over counted pairs of levels.
    """
    penalties = tuple(float(p) for p in penalties)
    if any(p < 0 for p in penalties):
        raise ValueError("penalties must not be negative")
    width = len(penalties)
    factors = tuple(factors)
    if stats is None:
        stats = fit_stats(fit_df, [f.column for f in factors], rating)
    if stats.mean is None:
        raise ValueError("the fit table has no ratings")
    # All fits share one count unless each has rows of its own.
    group_of = list(range(width)) if within else [0] * width
    groups = sorted(set(group_of))
    rows = fit_df.select(
        F.col(rating).alias("_r"), *[f.column for f in factors], *([F.array(*within).alias("_in")] if within else [])
    )
    if within:
        means = tuple(rows.selectExpr(*[f"avg(if(_in[{g}], _r, NULL))" for g in groups]).first())
    else:
        means = (stats.mean,) * width
    counts = [F.expr(f"{f'count_if(_in[{g}])' if within else 'count(*)'} AS n{g}") for g in groups]
    numbers = [f"n{g}" for g in groups]

    def sums(taken: Sequence[str]) -> list[Column]:
        """What each fit leaves of the ratings of a level, once ``taken`` is subtracted."""
        left = [f"_r - {_double(means[i])}{taken[i]}" for i in range(width)]
        return [F.expr(f"sum({f'if(_in[{i}], {x}, NULL)' if within else x}) AS v{i}") for i, x in enumerate(left)]

    def effects(v: str = "v{i}") -> list[str]:
        return [f"if(n{g} > 0, {v.format(i=i)} / (n{g} + {_double(p)}), NULL)" for i, (g, p) in enumerate(zip(group_of, penalties))]

    def finished(factor: Factor, levels: DataFrame, stored: bool = True, narrow: bool = False) -> SweepTable:
        """``levels``: _key, _null, the counts and the sums (``v0`` alone if ``narrow``)."""
        number = stats.levels[factor.column]
        found = effects("v0" if narrow else "v{i}")
        if narrow:
            source = levels.select("_key", "_null", "n0", "v0")
            terms = tuple(e.replace("n0", "{t}n0").replace("v0", "{t}v0") for e in found)
        else:
            source = levels.selectExpr("_key", "_null", f"greatest({', '.join(numbers)}, 0) AS n", *[f"{e} AS e{i}" for i, e in enumerate(found)])
            terms = tuple(f"{{t}}e{i}" for i in range(width))
        fits = number * _row_bytes(fit_df.schema[factor.column].dataType, 2 if narrow else width) <= broadcast_bytes
        if stored or fits:
            source = checkpointed(source)
        key = "if(_null, NULL, _key) AS _k"
        if narrow:
            df = source.selectExpr(key, "n0 AS n", *[f"{e} AS e{i}" for i, e in enumerate(found)])
        else:
            df = source.selectExpr(key, "n", *[f"e{i}" for i in range(width)])
        return SweepTable(factor, df, number, fits, source, terms)

    tables: list[SweepTable] = []
    taken = [""] * width
    many = max(factors, key=lambda f: stats.levels[f.column])
    at = factors.index(many) + 1
    for factor in factors[:at]:
        keyed = rows.select("*", *_key_columns(factor.column, fit_df.schema[factor.column].dataType))
        narrow = not tables and not within
        if factor == many and not narrow:
            keyed = keyed.repartition("_key", "_null")  # so that no sums are shuffled
        levels = keyed.groupBy("_key", "_null").agg(*counts, *(sums(taken)[:1] if narrow else sums(taken)))
        table = finished(factor, levels, stored=factor != many or narrow, narrow=narrow)
        tables.append(table)
        if factor != factors[-1]:
            rows, terms = _join_sweep(rows, table)
            taken = [f"{x} - {e}" for x, e in zip(taken, terms)]
            if not table.broadcast and factor != many:
                rows = written(rows, "ratings-with-effects")
    later = factors[at:]
    if later:
        columns = [f.column for f in later]
        own = checkpointed(rows.groupingSets([[c] for c in columns], *columns).agg(F.grouping_id().alias("_set"), *counts, *sums(taken)))
        pairs = [[a, b] for i, a in enumerate(columns) for b in columns[i + 1 :]]
        if pairs:
            shared = fit_df.select(*columns, *([F.array(*within).alias("_in")] if within else []))
            shared = checkpointed(shared.groupingSets(pairs, *columns).agg(F.grouping_id().alias("_set"), *counts))

    def grouped_by(*names: str) -> Column:
        """Rows of the grouping set of ``names``: a bit is set for each column left out."""
        return F.col("_set") == sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in names)

    for j, factor in enumerate(later):
        key = _key_columns(factor.column, fit_df.schema[factor.column].dataType)
        parts = own.where(grouped_by(factor.column)).select(*key, *numbers, *[f"v{i}" for i in range(width)])
        for table in tables[at:]:
            both, terms = _join_sweep(shared.where(grouped_by(factor.column, table.factor.column)), table)
            less = [F.expr(f"-n{g} * coalesce({e}, 0D) AS v{i}") for i, (g, e) in enumerate(zip(group_of, terms))]
            parts = parts.unionByName(both.select(*key, *[F.lit(0).cast("long").alias(n) for n in numbers], *less))
        levels = parts.groupBy("_key", "_null").agg(*[F.expr(f"sum({c}) AS {c}") for c in (*numbers, *[f"v{i}" for i in range(width)])])
        tables.append(finished(factor, levels))
    return SweepModel(means, penalties, tuple(tables))
