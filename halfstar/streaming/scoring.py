"""Score accepted feed messages with a saved model as they arrive, and monitor
the live model's daily accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.functions.columns import clamp, epoch_month, release_year
from halfstar.operators.effects import BROADCAST_BYTES, FACTORS
from halfstar.sources.feed import utc_day
from halfstar.streaming.feed_ingest import ACCEPTED, INGEST_STRUCT
from halfstar.streaming.aggregates import batch_folder
from halfstar.streaming.runner import run_available, stream_table

SCORED_STRUCT = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)

# Upper estimate of a broadcast effect's size.
EFFECT_BYTES = 128

# Type of each factor's level, to turn a saved level text back into a join key.
LEVEL_TYPES = {"item": "bigint", "user": "bigint", "genres": "string", "year": "int", "month": "int"}


def score_messages(messages: DataFrame, movies: DataFrame, model_rows: DataFrame):
    """Attach the five effects of a saved model to messages (user_id, item_id,
    rated_at), taking genres and release year from the catalog. Returns the
    joined rows and the sum of the effects (null when a level is absent from the
    model). Works on a stream or a table: the catalog and model are static tables
    joined to each row. Each factor's effects are broadcast if they are few, however many
    users there are, so that no month or year gathers its messages in one task."""
    levels = {r["factor"]: r["count"] for r in model_rows.groupBy("factor").count().collect()}
    scored = messages.join(movies.select("item_id", "genres", "title"), "item_id", "left")
    scored = scored.withColumn("release_year", release_year("title")).withColumn("rating_month", epoch_month("rated_at"))
    pred = None
    for factor in FACTORS:
        table = model_rows.where(F.col("factor") == factor.name).select(
            F.col("level").cast(LEVEL_TYPES[factor.name]).alias("_k"), F.col("effect").alias(f"_e_{factor.name}")
        )
        if levels.get(factor.name, 0) * EFFECT_BYTES <= BROADCAST_BYTES:
            table = F.broadcast(table)
        scored = scored.join(table, scored[factor.column].eqNullSafe(table["_k"]), "left").drop("_k")
        term = F.col(f"_e_{factor.name}")
        pred = term if pred is None else pred + term
    return scored, pred


def _model_mean(model_rows: DataFrame) -> float:
    row = model_rows.where(F.col("factor") == "mean").select("effect").first()
    if row is None:
        raise ValueError("the model has no mean row")
    return float(row[0])


def scoring_stream(
    spark: SparkSession,
    ingest_sink: str,
    movies: DataFrame,
    model_rows: DataFrame,
    sink_path: str,
    checkpoint_path: str,
) -> None:
    """Append one scored row per accepted message to ``sink_path``."""
    accepted = stream_table(spark, ingest_sink, INGEST_STRUCT).where(F.col("status") == ACCEPTED)
    mu = _model_mean(model_rows)
    scored, effects = score_messages(accepted, movies, model_rows)
    out = scored.select(
        "msg_id", "received_at", "user_id", "item_id", "rating", clamp(F.lit(mu) + effects).alias("prediction")
    )
    query = (
        out.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def monitor_stream(spark: SparkSession, scored_sink: str, result_path: str, checkpoint_path: str) -> None:
    """Daily accuracy of the live model: scored and unscored messages and the
    running sum of squared errors per UTC day of arrival."""
    scored = stream_table(spark, scored_sink, SCORED_STRUCT)
    ok = F.col("prediction").isNotNull()
    err = F.col("rating") - F.col("prediction")
    daily = scored.groupBy(utc_day("received_at").alias("day")).agg(
        F.count_if(ok).cast("long").alias("n_scored"),
        F.count_if(~ok).cast("long").alias("n_unscored"),
        F.sum(F.when(ok, err * err)).alias("sse"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "day",
            "n_scored",
            "n_unscored",
            F.when(F.col("n_scored") > 0, F.sqrt(F.col("sse") / F.col("n_scored"))).alias("rmse"),
        ).write.mode("overwrite").parquet(batch_folder(result_path, batch_id))

    query = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
