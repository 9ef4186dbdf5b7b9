"""One-minute bars maintained from a tick stream, revised when late or replayed ticks arrive.

Each micro-batch appends its valid ticks to a tick store partitioned by UTC day, then rebuilds
the bars of exactly the days it touched from the store (each ``tick_id`` once) and overwrites
those day partitions of the bar table (dynamic partition overwrite). Rebuilding from the store
makes every batch idempotent: a replayed batch or a tick seen twice changes nothing, and a late
tick revises its minute however late it is. Nothing is kept in streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.market import finish_bars, minute_start, ohlcv, utc_date, valid_price
from tessera.schemas import TICK_DDL

BAR_COLUMNS = ["symbol", "bar_start", "open", "high", "low", "close", "volume"]


def tick_stream(spark: SparkSession, landing_path: str) -> DataFrame:
    """The landed tick files as a stream, with the declared tick schema."""
    return spark.readStream.schema(TICK_DDL).parquet(landing_path)


def rebuild_days(spark: SparkSession, store_path: str, bars_path: str, days: list) -> None:
    """Recompute the minute bars of ``days`` from the tick store and overwrite their partitions."""
    if not days:
        return
    ticks = (spark.read.parquet(store_path).where(F.col("day").isin(days))
             .dropDuplicates(["tick_id"]))
    bars = finish_bars(ohlcv(ticks, ["symbol", minute_start(F.col("ts")).alias("bar_start")]))
    (bars.select(*BAR_COLUMNS, utc_date(F.col("bar_start")).alias("day")).hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(bars_path))


def maintain_minute_bars(spark: SparkSession, landing_path: str, store_path: str, bars_path: str,
                         checkpoint: str, rebuild=rebuild_days) -> int:
    """Run the bar stream until caught up (``availableNow``); return ticks seen this run.

    ``rebuild(spark, store_path, bars_path, days)`` makes what is derived from the ticks of the touched days.
    """
    seen = []

    def _batch(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(valid_price()).withColumn("day", utc_date(F.col("ts"))).persist()
        try:
            # few files per touched day and batch; a day too large for one task is split
            valid.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(store_path)
            # the touched days of one micro-batch: a short list bounded by the batch's time span
            days = [r[0] for r in valid.select("day").distinct().collect()]
            rebuild(spark, store_path, bars_path, days)
            seen.append(valid.count())
        finally:
            valid.unpersist()

    query = (tick_stream(spark, landing_path).writeStream
             .foreachBatch(_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return sum(seen)


def read_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    return spark.read.parquet(bars_path).select(*BAR_COLUMNS)
