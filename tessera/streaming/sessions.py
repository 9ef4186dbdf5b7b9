"""Trading sessions maintained from a tick stream: bursts of a symbol's ticks with short gaps only.

The stream keeps the ticks by UTC day, as the bar stream does, and for each day it touched rebuilds the
sessions within that day. Sessions that go on over midnight are joined when they are read. So a late
tick may extend a session, start one or join two, however late it comes, while a batch rewrites
only its own days and may be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.market import finish_bars, merge_bars, minute_bars, utc_date
from tessera.streaming.ticks import maintain_minute_bars

GAP_MINUTES = 30


def joined(parts: DataFrame, within: list[str], gap_minutes: int) -> DataFrame:
    """Join partial bars that follow each other within ``gap_minutes``, among rows with equal ``within`` columns.

    The parts (bars of minutes, or sessions of days) don't overlap, so each is compared with the one before.
    """
    in_order = Window.partitionBy(*within).orderBy("first")
    pause = F.unix_micros("first.ts") - F.unix_micros(F.lag("last.ts").over(in_order))
    apart = parts.withColumn("apart", F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True)).cast("int"))
    return merge_bars(apart.withColumn("session", F.sum("apart").over(in_order)), [*within, "session"]).drop("session")


def sessions_of(ticks: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The sessions of valid ticks, day by day. Gaps last a minute at least, so minute bars can stand for the ticks."""
    minutes = minute_bars(ticks).withColumn("day", utc_date(F.col("minute")))
    return joined(minutes, ["symbol", "day"], gap_minutes)


def maintain_sessions(spark: SparkSession, landing_path: str, store_path: str, sessions_path: str, checkpoint: str,
                      gap_minutes: int = GAP_MINUTES) -> int:
    """Run the session stream until caught up; return the ticks seen in this run."""

    def rebuild(spark: SparkSession, store: str, path: str, days: list) -> None:
        if days:
            ticks = spark.read.parquet(store).where(F.col("day").isin(days)).dropDuplicates(["tick_id"]).drop("day")
            (sessions_of(ticks, gap_minutes).hint("rebalance", "day").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))

    return maintain_minute_bars(spark, landing_path, store_path, sessions_path, checkpoint, rebuild)


def read_sessions(days: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Whole sessions from the stored sessions of days."""
    return finish_bars(joined(days.drop("day"), ["symbol"], gap_minutes)).select(
        "symbol", F.col("first.ts").alias("session_start"), F.col("last.ts").alias("session_end"), "open", "high", "low",
        "close", "volume", "ticks")
