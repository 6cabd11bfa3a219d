"""The analysis data sets, built once per job and reused by its steps.

``development`` and ``validation`` come from the outer holdout H(0.1, 1) of the
joined ratings, with uncovered held-out rows given back to development. ``train``
and ``test`` come from the inner holdout H(0.2, 2) of development, with uncovered
test rows dropped. A job that reads a split again and again writes its rows once, as
Parquet, so that each step reads only the columns it needs; a job that reads it
once writes nothing. Written splits hold numbers only: titles and genres stay in
a table of catalog entries, and are joined to the rows that a step reads.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import epoch_month
from halfstar.operators.catalog import catalog_entries, enrich, with_entry, with_texts, without_texts
from halfstar.operators.effects import (
    FACTORS,
    GENRES,
    ITEM,
    MONTH,
    USER,
    YEAR,
    EffectModel,
    FitStats,
    fit_effects,
    fit_stats,
)
from halfstar.operators.evaluate import PENALTY_GRID, best_penalty, error_curve
from halfstar.operators.split import coverage_flags, hash_start, holdout_flags
from halfstar.operators.tuning import PenaltyFits, fit_penalties
from halfstar.sources import tables
from halfstar.sources.storage import written
from halfstar.sources.versions import append_version, read_version

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "title", "genres"]
ENTRY_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "entry"]
OUTER = (0.1, 1)
INNER = (0.2, 2)
FINAL_PENALTY = 4.75


def split_outer(joined: DataFrame, fraction: float = OUTER[0], seed: int = OUTER[1]) -> DataFrame:
    """Label every joined rating 'development' or 'validation'.

    Held-out rows whose item and user both occur among the kept rows form
    validation; the others are given back to development, so no row is lost.
    """
    return label_outer(holdout_flags(joined.select(*RATING_COLUMNS), fraction, seed))


def _without_flags(flagged: DataFrame) -> list[str]:
    return [c for c in flagged.columns if c not in ("stratum", "held")]


def label_outer(flagged: DataFrame, store: bool = False) -> DataFrame:
    """With ``store``, the held rows are written with what is known of them. Reading the
    labels again then costs no more than comparing hashes with the holdout's boundary."""
    columns = _without_flags(flagged)
    kept = flagged.where(~F.col("held"))
    held = coverage_flags(flagged.where(F.col("held")), kept)
    if store:
        held = written(held, "held-ratings", "zstd")
    covered = F.col("item_id_known") & F.col("user_id_known")
    return kept.select(*columns, F.lit("development").alias("split")).unionByName(
        held.select(*columns, F.when(covered, F.lit("validation")).otherwise(F.lit("development")).alias("split"))
    )


def hashed_flags(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Flag ``rows`` with the holdout H(fraction, seed).

    The rows are read several times (counts, boundary, kept keys, labels), so they are
    hashed once and written with the start of their hash. ``rows`` should hold no texts.
    """
    hashed = written(rows.withColumn("_start", hash_start(seed)), "hashed-ratings", "zstd")
    return holdout_flags(hashed, fraction, seed)


def uncovered_rows(joined: DataFrame, fraction: float = OUTER[0], seed: int = OUTER[1]) -> DataFrame:
    """Held-out rows of the outer holdout whose item or user is unknown among kept rows."""
    flagged = holdout_flags(joined.select(*RATING_COLUMNS), fraction, seed)
    kept = flagged.where(~F.col("held"))
    held = coverage_flags(flagged.where(F.col("held")), kept)
    reason = (
        F.when(~F.col("item_id_known") & ~F.col("user_id_known"), F.lit("both"))
        .when(~F.col("item_id_known"), F.lit("item"))
        .when(~F.col("user_id_known"), F.lit("user"))
    )
    return held.select(*RATING_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def split_inner(development: DataFrame, fraction: float = INNER[0], seed: int = INNER[1]) -> DataFrame:
    """Label development rows 'train' or 'test'; held-out rows with an item or user
    unknown in train are dropped."""
    return label_inner(holdout_flags(development.select(*RATING_COLUMNS), fraction, seed))


def label_inner(flagged: DataFrame) -> DataFrame:
    columns = _without_flags(flagged)
    train = flagged.where(~F.col("held"))
    held = coverage_flags(flagged.where(F.col("held")), train)
    test = held.where(F.col("item_id_known") & F.col("user_id_known"))
    return train.select(*columns, F.lit("train").alias("split")).unionByName(
        test.select(*columns, F.lit("test").alias("split"))
    )


class Analysis:
    """Lazily built data sets and models of one analysis run."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, ratings: DataFrame | None = None,
                 movies: DataFrame | None = None, outer: DataFrame | None = None,
                 snapshot: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._ratings = ratings
        self._movies = movies
        self._outer = outer
        self._snapshot = snapshot

    @cached_property
    def ratings(self) -> DataFrame:
        return self._ratings if self._ratings is not None else tables.ratings(self.spark, self.data_dir)

    @cached_property
    def movies(self) -> DataFrame:
        return self._movies if self._movies is not None else tables.movies(self.spark, self.data_dir)

    @cached_property
    def joined(self) -> DataFrame:
        return enrich(self.ratings, self.movies)

    @cached_property
    def entries(self) -> DataFrame:
        """The catalog entries that ratings are joined to, written once."""
        return written(catalog_entries(self.movies if self._outer is None else self._outer), "catalog-entries")

    def _titled(self, rows: DataFrame, *more: str) -> DataFrame:
        return with_texts(rows, self.entries).select(*RATING_COLUMNS, *more)

    def with_features(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the texts of their catalog entry, release year and rating month."""
        month = epoch_month("rated_at").alias("rating_month")
        return with_texts(rows, self.entries).select(*RATING_COLUMNS, "release_year", month)

    @cached_property
    def outer_ratings(self) -> DataFrame:
        """All ratings with the key of their catalog entry and their split 'development' or
        'validation'. They are written once, with their hashes, and so are the held-out ones."""
        if self._outer is not None or self._snapshot is not None:
            return written(without_texts(self.outer, self.entries).select(*ENTRY_COLUMNS, "split"), "split", "zstd")
        return label_outer(hashed_flags(with_entry(self.ratings, self.movies), *OUTER), store=True)

    @property
    def _outer_plan(self) -> DataFrame:
        return label_outer(hashed_flags(with_entry(self.ratings, self.movies), *OUTER))

    @cached_property
    def _inner_flags(self) -> DataFrame:
        """Development with the flags of the inner holdout. Unless the outer split is there
        already, ratings are hashed for both holdouts at once."""
        if "outer_ratings" in self.__dict__ or self._outer is not None or self._snapshot is not None:
            return hashed_flags(self.development_ratings, *INNER)
        rows = with_entry(self.ratings, self.movies).withColumn("_inner", hash_start(INNER[1]))
        outer = label_outer(hashed_flags(rows, *OUTER), store=True)
        self.outer_ratings = outer.select(*ENTRY_COLUMNS, "split")
        development = outer.where(F.col("split") == "development")
        return holdout_flags(development.select(*ENTRY_COLUMNS, F.col("_inner").alias("_start")), *INNER)

    @cached_property
    def outer(self) -> DataFrame:
        """The same rows with titles and genres. When a snapshot folder is given, they are
        appended to it as a new version and read from there."""
        if self._outer is not None:
            return self._outer
        if self._snapshot is None:
            return self._titled(self.outer_ratings, "split")
        version = append_version(self._titled(self._outer_plan, "split"), self._snapshot, ("split",))
        return read_version(self.spark, self._snapshot, version).select(*RATING_COLUMNS, "split")

    def _outer_part(self, split: str) -> DataFrame:
        return self.outer_ratings.where(F.col("split") == split).select(*ENTRY_COLUMNS)

    @cached_property
    def development_ratings(self) -> DataFrame:
        """Development without titles and genres, for steps that need only numbers."""
        return self._outer_part("development")

    @cached_property
    def development(self) -> DataFrame:
        return self._titled(self.development_ratings)

    @cached_property
    def development_plan(self) -> DataFrame:
        """The same rows as ``development``, whose labels are not written: for jobs that read
        them once."""
        return self._titled(self._outer_plan.where(F.col("split") == "development"))

    @cached_property
    def validation_ratings(self) -> DataFrame:
        """Validation without titles and genres."""
        return self._outer_part("validation")

    @cached_property
    def inner_ratings(self) -> DataFrame:
        """Development ratings with split 'train' or 'test', written once."""
        return written(label_inner(self._inner_flags), "split", "zstd")

    @property
    def train_ratings(self) -> DataFrame:
        """Train without titles and genres. For jobs that leave test alone, nothing is written."""
        if "inner_ratings" in self.__dict__:
            return self.inner_ratings.where(F.col("split") == "train").select(*ENTRY_COLUMNS)
        return self._inner_flags.where(~F.col("held")).select(*ENTRY_COLUMNS)

    @cached_property
    def inner(self) -> DataFrame:
        """The same rows with titles and genres."""
        return self._titled(self.inner_ratings, "split")

    @cached_property
    def train(self) -> DataFrame:
        return self.with_features(self.inner_ratings.where(F.col("split") == "train"))

    @cached_property
    def test(self) -> DataFrame:
        return self.with_features(self.inner_ratings.where(F.col("split") == "test"))

    @cached_property
    def development_features(self) -> DataFrame:
        return self.with_features(self.development_ratings)

    @cached_property
    def validation_features(self) -> DataFrame:
        return self.with_features(self.validation_ratings)

    @cached_property
    def train_stats(self) -> FitStats:
        return fit_stats(self.train, [f.column for f in FACTORS])

    @cached_property
    def development_stats(self) -> FitStats:
        """Titles and genres are counted among the catalog's entries, which are far fewer."""
        found = fit_stats(self.development_ratings, [ITEM.column, USER.column])
        texts = fit_stats(self.entries, [GENRES.column, YEAR.column], "entry")
        return FitStats(found.mean, {**found.levels, **texts.levels, MONTH.column: 13})

    def tuned_on(self, *scored: DataFrame) -> PenaltyFits:
        """The model fit on train at every penalty of the tuning grid, with its errors on each
        of ``scored`` (from part 1 on)."""
        columns = [*[f.column for f in FACTORS], "rating"]
        parts = [t.select(*columns, F.lit(i).alias("part")) for i, t in enumerate((self.train, *scored))]
        return fit_penalties(reduce(DataFrame.unionByName, parts), PENALTY_GRID, [[0]], dict.fromkeys(range(1, len(parts)), 0))

    @cached_property
    def grid(self) -> PenaltyFits:
        return self.tuned_on(self.test)

    @cached_property
    def ladder_model(self) -> EffectModel:
        """Effects at penalty 0: read from the grid when it exists, else fit alone."""
        if "grid" in self.__dict__:
            return self.grid.model(0.0)
        return fit_penalties(self.train.withColumn("part", F.lit(0)), (0.0,), [[0]], {}).model(0.0)

    @cached_property
    def curve(self) -> DataFrame:
        """The 41-point penalty curve: position, penalty, rmse."""
        return error_curve(self.grid.errors)

    @cached_property
    def best(self) -> tuple[float | None, float | None]:
        row = best_penalty(self.curve).first()
        return (None, None) if row is None else (row["penalty"], row["rmse"])

    @cached_property
    def regularized_model(self) -> EffectModel:
        penalty = self.best[0]
        if penalty is None:
            raise ValueError("no penalty gives a test RMSE")
        return self.grid.model(penalty)

    def fit_final_models(self, *penalties: float) -> None:
        """Fit the final model at several penalties together, for ``final_model`` to return."""
        fits = fit_penalties(self.development_features.withColumn("part", F.lit(0)), penalties, [[0]], {})
        self.__dict__.update({("final", p): fits.model(p) for p in penalties})

    def final_model(self, penalty: float = FINAL_PENALTY) -> EffectModel:
        key = ("final", penalty)
        if key not in self.__dict__:
            self.__dict__[key] = fit_effects(
                self.development_features, FACTORS, penalty, stats=self.development_stats
            )
        return self.__dict__[key]
