"""Scoring: root mean squared error, the model ladder, the penalty sweep and
choice of the best penalty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.effects import EffectModel, SweepModel

# Method names of the model ladder, one per number of effects used (0 to 5).
LADDER_METHODS = (
    "Average rating",
    "Movie effects",
    "Movie + User effects",
    "Movie + User + Genre effects",
    "Movie + User + Genre + Year effects",
    "Movie + User + Genre + Year + Month effects",
)
REGULARIZED_METHOD = "Regularization"
CLAMPED_METHOD = "Adjusting max and min values"

# The tuning grid: 0, 0.25, ..., 10.
PENALTY_GRID = tuple(i * 0.25 for i in range(41))


def rmse_expr(label: Column, prediction: Column) -> Column:
    """RMSE over all rows; null if any prediction (or label) is null."""
    err = label - prediction
    return F.when(F.count_if(err.isNull()) == 0, F.sqrt(F.avg(err * err)))


def missing_expr(prediction: Column) -> Column:
    return F.count_if(prediction.isNull()).cast("long")


def rmse_summary(df: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: rmse, n_rows, n_missing."""
    return df.agg(
        rmse_expr(F.col(label), F.col(prediction)).alias("rmse"),
        F.count(F.lit(1)).alias("n_rows"),
        missing_expr(F.col(prediction)).alias("n_missing"),
    )


def ladder(model: EffectModel, test: DataFrame, label: str = "rating") -> DataFrame:
    """Test RMSE using the first 0..K effects of ``model``, in one scoring pass.

    Rows: step (1..K+1), method, rmse, n_rows, n_missing.
    """
    scored = model.with_effects(test)
    aggs = []
    for k in range(len(model.tables) + 1):
        pred = model.prediction(k)
        aggs += [rmse_expr(F.col(label), pred).alias(f"r{k}"), missing_expr(pred).alias(f"m{k}")]
    row = scored.agg(F.count(F.lit(1)).alias("n"), *aggs)
    entries = [
        F.struct(
            F.lit(k + 1).alias("step"),
            F.lit(LADDER_METHODS[k] if k < len(LADDER_METHODS) else f"{k} effects").alias("method"),
            F.col(f"r{k}").alias("rmse"),
            F.col("n").alias("n_rows"),
            F.col(f"m{k}").alias("n_missing"),
        )
        for k in range(len(model.tables) + 1)
    ]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def sweep_errors(model: SweepModel, df: DataFrame, label: str = "rating") -> DataFrame:
    """Unclamped errors of each fit of ``model``: rows (position, penalty, sse, n_scored,
    n_missing). A row is missing where one of its levels is absent from the fit."""
    width = len(model.penalties)
    scored = model.predictions(df.select(label, *[t.factor.column for t in model.tables]), "_p")
    # A level is absent at every penalty or at none.
    squares = [F.expr(f"sum(power(`{label}` - _p{i}, 2)) AS a{i}") for i in range(width)]
    row = scored.agg(F.expr("count(*) AS n"), F.expr(f"count(`{label}` - _p0) AS known"), *squares)
    fields = "{i} AS position, {p!r}D AS penalty, a{i} AS sse, known AS n_scored, n - known AS n_missing"
    entries = [f"struct({fields.format(i=i, p=p)})" for i, p in enumerate(model.penalties)]
    return row.selectExpr(f"inline(array({', '.join(entries)}))")


def error_curve(errors: DataFrame) -> DataFrame:
    """RMSE at each penalty, null where a row is missing: rows (position, penalty, rmse)."""
    rmse = F.when(F.col("n_missing") == 0, F.sqrt(F.col("sse") / F.col("n_scored")))
    return errors.select("position", "penalty", rmse.alias("rmse"))


def sweep_curve(model: SweepModel, test: DataFrame, label: str = "rating") -> DataFrame:
    """Unclamped test RMSE at each penalty of ``model``: rows (position, penalty, rmse)."""
    return error_curve(sweep_errors(model, test, label))


def best_penalty(curve: DataFrame) -> DataFrame:
    """The lowest-RMSE point, earliest on ties, nulls skipped: one row or none."""
    return (
        curve.where(F.col("rmse").isNotNull())
        .orderBy("rmse", "position")
        .limit(1)
        .select(F.col("penalty").cast("double"), F.col("rmse").cast("double"))
    )

