"""Splitting, fitting, tuning and final evaluation of the additive rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import clamp, epoch_month, score_band
from halfstar.operators import joint_effects
from halfstar.operators.catalog import with_features
from halfstar.operators.effects import FACTORS, GENRES, ITEM, MONTH, USER, YEAR, EffectModel, fit_effects
from halfstar.operators.evaluate import (
    CLAMPED_METHOD,
    REGULARIZED_METHOD,
    ladder,
    rmse_summary,
)
from halfstar.operators.ranking import top_with_ties
from halfstar.operators.split import holdout_flags
from halfstar.plans.context import FINAL_PENALTY, RATING_COLUMNS, Analysis
from halfstar.sources.storage import workspace
from halfstar.sources.versions import append_version, complete_versions, newest_version, read_version


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its catalog title and genres (null when the movie is unknown)."""
    return Analysis(spark, data_dir).joined


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined rating with its release year and UTC rating month."""
    return with_features(Analysis(spark, data_dir).joined)


def stratified_holdout_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outer holdout's flags over all ratings: stratum 0-3 and held."""
    a = Analysis(spark, data_dir)
    return holdout_flags(a.ratings, 0.1, 1).select(
        "user_id", "item_id", "rating", "rated_at", "stratum", "held"
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete development/validation snapshot at ``path``."""
    return newest_version(spark, path).select(*RATING_COLUMNS, "split")


def prepare_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the validation holdout, save it as a snapshot and return every row with its split."""
    path = workspace(spark, data_dir, "snapshot")
    return Analysis(spark, data_dir, snapshot=path).outer


def uncovered_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer held-out rows whose item or user is unknown outside the holdout."""
    from halfstar.plans.context import uncovered_rows

    return uncovered_rows(Analysis(spark, data_dir).joined)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development split into train and a covered 20% test set."""
    return Analysis(spark, data_dir).inner


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users, movies and mean rating of the four data sets."""
    a = Analysis(spark, data_dir)
    both = a.outer_ratings.unionByName(a.inner_ratings)
    return both.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
    )


def effect_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and five effect tables fit on train at penalty 0."""
    return Analysis(spark, data_dir).ladder_model.effect_rows()


def model_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the mean-only model and of each model adding one more effect."""
    a = Analysis(spark, data_dir)
    return ladder(a.ladder_model, a.test).select(
        F.col("step").cast("int"), "method", "rmse", "n_rows", "n_missing"
    )


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclamped five-effect test RMSE at each penalty 0, 0.25, ..., 10."""
    return Analysis(spark, data_dir).curve.select("penalty", "rmse")


def best_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty with the lowest test RMSE, earliest on ties."""
    from halfstar.operators.evaluate import best_penalty as choose

    return choose(Analysis(spark, data_dir).curve)


def _scored(model: EffectModel, df: DataFrame) -> DataFrame:
    return model.predict(df).withColumn("clamped_prediction", clamp("prediction"))


def regularized_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-effect model at the best penalty: test RMSE and the range of its predictions."""
    a = Analysis(spark, data_dir)
    scored = _scored(a.regularized_model, a.test)
    return scored.agg(
        F.lit(a.best[0]).cast("double").alias("penalty"),
        rmse_summary_expr("prediction"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.count_if(F.col("prediction").isNull()).cast("long").alias("n_missing"),
    )


def rmse_summary_expr(prediction: str):
    from halfstar.operators.evaluate import rmse_expr

    return rmse_expr(F.col("rating"), F.col(prediction)).alias("rmse")


def clamped_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regularized model with predictions clamped to [0.5, 5], scored on test."""
    a = Analysis(spark, data_dir)
    scored = _scored(a.regularized_model, a.test)
    return scored.agg(F.lit(a.best[0]).cast("double").alias("penalty"), rmse_summary_expr("clamped_prediction"))


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row test predictions of the regularized model, raw and clamped."""
    a = Analysis(spark, data_dir)
    return _scored(a.regularized_model, a.test).select(
        "user_id", "item_id", "rating", "rated_at", "prediction", "clamped_prediction"
    )


def leaderboard(a: Analysis, curve_path: str | None = None) -> DataFrame:
    """Steps 1-6 (penalty 0 ladder), 7 (best penalty) and 8 (clamped), with score bands."""
    # The curve comes first: the ladder and the tuned model are then read from the
    # same grid fit instead of being fit again.
    curve = a.curve
    if curve_path:
        append_version(curve, curve_path)
    steps = ladder(a.ladder_model, a.test).select("step", "method", "rmse")
    if a.best[0] is None:  # no penalty has a test RMSE, so neither has the tuned model
        tuned = a.spark.range(1).select(*[F.lit(None).cast("double").alias(c) for c in ("r7", "r8")])
    else:
        tuned = _scored(a.regularized_model, a.test).agg(
            rmse_summary_expr("prediction").alias("r7"),
            rmse_summary_expr("clamped_prediction").alias("r8"),
        )
    tuned = tuned.select(
        F.explode(
            F.array(
                F.struct(F.lit(7).alias("step"), F.lit(REGULARIZED_METHOD).alias("method"), F.col("r7").alias("rmse")),
                F.struct(F.lit(8).alias("step"), F.lit(CLAMPED_METHOD).alias("method"), F.col("r8").alias("rmse")),
            )
        ).alias("e")
    ).select("e.*")
    board = steps.unionByName(tuned)
    return board.select(F.col("step").cast("int"), "method", "rmse", score_band("rmse").alias("score"))


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the model ladder, the tuned model and its clamped form; the
    41-point penalty curve is kept as a side table."""
    a = Analysis(spark, data_dir)
    return leaderboard(a, workspace(spark, data_dir, "penalty_curve"))


def save_model(model: EffectModel, path: str) -> str:
    """Write the model -- penalty, mean and effect tables -- as a new version of
    the table at ``path``. Readers take the newest complete version, so the
    previous model is replaced only once this write has committed."""
    return append_version(model.effect_rows().withColumn("penalty", F.lit(model.penalty)), path)


def load_model_rows(spark: SparkSession, path: str) -> DataFrame:
    """Effect rows (factor, level, effect, n, penalty) of the newest model at ``path``."""
    return newest_version(spark, path)


def fit_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on all of development at penalty 4.75 and save it."""
    a = Analysis(spark, data_dir)
    model = a.final_model(FINAL_PENALTY)
    path = workspace(spark, data_dir, "final_model")
    version = save_model(model, path)
    return read_version(spark, path, version).select("factor", "level", "effect", "n")


def fit_joint_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all five effects of the final model together on development and save the model."""
    a = Analysis(spark, data_dir)
    rows = a.development_ratings.withColumn("rating_month", epoch_month("rated_at"))
    model = joint_effects.fit_joint_effects(rows, FINAL_PENALTY, entries=a.entries)
    path = workspace(spark, data_dir, "joint_model")
    version = save_model(model, path)
    return read_version(spark, path, version).select("factor", "level", "effect", "n")


def _final_scores(a: Analysis, penalty: float) -> DataFrame:
    return _scored(a.final_model(penalty), a.validation_features)


def final_evaluation_at(a: Analysis, penalty: float) -> DataFrame:
    scored = _final_scores(a, penalty)
    return scored.agg(
        F.lit(float(penalty)).alias("penalty"),
        rmse_summary_expr("clamped_prediction"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("clamped_prediction").isNull()).cast("long").alias("n_missing"),
    ).withColumn("score", score_band("rmse"))


def final_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on development at penalty 4.75, clamp, and score validation."""
    return final_evaluation_at(Analysis(spark, data_dir), FINAL_PENALTY)


def published_model(a: Analysis) -> EffectModel:
    """Development fit at the tuned penalty with the train mean, whose month stage
    leaves the genre effect out of its residual."""
    penalty = a.best[0]
    if penalty is None:
        raise ValueError("no penalty gives a test RMSE")
    return fit_effects(
        a.development_features,
        FACTORS,
        penalty,
        mean=a.train_stats.mean,
        stats=a.development_stats,
        residual_terms={MONTH.name: [ITEM.name, USER.name, YEAR.name]},
    )


def final_validation_frame(a: Analysis) -> DataFrame:
    scored = _scored(published_model(a), a.validation_features)
    return scored.agg(
        F.lit(a.best[0]).cast("double").alias("penalty"),
        rmse_summary_expr("clamped_prediction"),
        F.count(F.lit(1)).alias("n_rows"),
    ).withColumn("score", score_band("rmse"))


def final_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final score as published: tuned penalty, train mean, clamped."""
    return final_validation_frame(Analysis(spark, data_dir))


def mixed_model(a: Analysis, penalty: float = FINAL_PENALTY) -> EffectModel:
    """Mean and item effect from development; user, genres and year fit on train."""
    train = a.train_ratings
    titled = a.with_features(train)
    return fit_effects(
        a.development_ratings,
        (ITEM, USER, GENRES, YEAR),
        penalty,
        stats=a.development_stats,
        sources={USER.name: train, GENRES.name: titled, YEAR.name: titled},
    )


def final_evaluation_mixed_frame(a: Analysis) -> DataFrame:
    scored = _scored(mixed_model(a), a.validation_features)
    ok = F.col("clamped_prediction").isNotNull()
    err = F.col("rating") - F.col("clamped_prediction")
    return scored.agg(
        F.sqrt(F.avg(F.when(ok, err * err))).alias("rmse"),
        F.count_if(ok).cast("long").alias("n_scored"),
        F.count_if(~ok).cast("long").alias("n_missing"),
    )


def final_evaluation_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final score with effects drawn from development and train, as the second
    final block of the analysis intends."""
    return final_evaluation_mixed_frame(Analysis(spark, data_dir))


def final_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the final evaluation variants side by side."""
    a = Analysis(spark, data_dir)
    best = a.best[0]
    if best is None:
        raise ValueError("no penalty gives a test RMSE")
    a.fit_final_models(best, FINAL_PENALTY)
    at_best = final_evaluation_at(a, best).select(
        F.lit("consistent, best penalty").alias("variant"), "penalty", "rmse", "n_missing"
    )
    at_final = final_evaluation_at(a, FINAL_PENALTY).select(
        F.lit("consistent, 4.75").alias("variant"), "penalty", "rmse", "n_missing"
    )
    published = _scored(published_model(a), a.validation_features).agg(
        F.lit("published").alias("variant"),
        F.lit(best).cast("double").alias("penalty"),
        rmse_summary_expr("clamped_prediction"),
        F.count_if(F.col("clamped_prediction").isNull()).cast("long").alias("n_missing"),
    )
    mixed = final_evaluation_mixed_frame(a).select(
        F.lit("mixed").alias("variant"), F.lit(FINAL_PENALTY).alias("penalty"), "rmse", "n_missing"
    )
    return at_best.unionByName(at_final).unionByName(published).unionByName(mixed)


ACTIVITY_BANDS = ((1000, "1000+"), (100, "100-999"), (10, "10-99"), (1, "1-9"))


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final validation error broken down by each user's development row count."""
    a = Analysis(spark, data_dir)
    model = a.final_model(FINAL_PENALTY)
    user_table = next(t for t in model.tables if t.factor.name == USER.name)
    counts = user_table.df.select(F.col("_k").alias("user_id"), F.col("n").alias("_dev_n"))
    scored = _scored(model, a.validation_features).join(counts, "user_id", "left")
    band = None
    for low, label in ACTIVITY_BANDS:
        cond = F.col("_dev_n") >= F.lit(low)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return (
        scored.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            rmse_summary_expr("clamped_prediction"),
            F.avg(F.col("clamped_prediction") - F.col("rating")).alias("mean_error"),
        )
    )


def top_movies_by_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies with the largest shrunken development movie effect, ties kept."""
    a = Analysis(spark, data_dir)
    model = fit_effects(a.development_ratings, (ITEM,), FINAL_PENALTY)
    effects = model.tables[0].df.select(F.col("_k").alias("item_id"), "effect", "n")
    top = top_with_ties(effects, "effect", 10)
    titles = a.movies.select("item_id", "title")
    return top.join(titles, "item_id", "left").select("item_id", "title", "effect", "n", "rank")


def report_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard and final score starting from the saved development/validation
    snapshot; the split is rebuilt only when no complete snapshot has been saved."""
    path = workspace(spark, data_dir, "snapshot")
    if complete_versions(spark, path):
        a = Analysis(spark, data_dir, outer=read_snapshot(spark, path))
    else:
        a = Analysis(spark, data_dir, snapshot=path)
    board = leaderboard(a)
    final = final_validation_frame(a).select(
        F.lit(9).alias("step"), F.lit("Final validation").alias("method"), "rmse", "score"
    )
    return board.unionByName(final)


def predict_with_fallback(model: EffectModel, df: DataFrame) -> DataFrame:
    """Clamped predictions that are never null: an effect whose level is absent
    from the fit contributes nothing instead of voiding the prediction."""
    with_e = model.with_effects(df)
    expr = F.lit(model.mean)
    for t in model.tables:
        expr = expr + F.coalesce(F.col("e_" + t.factor.name), F.lit(0.0))
    return with_e.withColumn("prediction", clamp(expr))


def predict_validation_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A prediction in [0.5, 5] for every validation row, fit on development alone."""
    a = Analysis(spark, data_dir)
    scored = predict_with_fallback(a.final_model(FINAL_PENALTY), a.validation_features)
    return scored.select("user_id", "item_id", "rated_at", "rating", "prediction")
