"""Correlations between the daily returns of all pairs of symbols, in blocks of symbols."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Symbols in a block. A task compares two blocks, so it holds the closes of at most twice as many.
BLOCK = 128


def _correlated(closes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return days and correlation of one symbol with each row of ``others``; days without a bar are NaN."""
    common = ~np.isnan(closes) & ~np.isnan(others)
    # the common day before each day: the last one seen, moved on by a day
    seen = np.maximum.accumulate(np.where(common, np.arange(common.shape[1]), -1), axis=1)
    before = np.concatenate([np.full((len(others), 1), -1), seen[:, :-1]], axis=1)
    used = common & (before >= 0)
    days = used.sum(axis=1)

    def returns(values: np.ndarray) -> np.ndarray:
        return np.where(used, values / np.take_along_axis(values, np.maximum(before, 0), axis=1) - 1, np.nan)

    x, y = returns(np.broadcast_to(closes, others.shape)), returns(others)
    varied = np.ones(len(others), dtype=bool)
    for r in (x, y):
        varied &= np.where(used, r, -np.inf).max(axis=1, initial=-np.inf) > np.where(used, r, np.inf).min(axis=1, initial=np.inf)
    x, y = (np.where(used, r - (np.where(used, r, 0).sum(axis=1) / np.maximum(days, 1))[:, None], 0) for r in (x, y))
    spread = np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
    found = np.clip((x * y).sum(axis=1) / np.where(spread > 0, spread, 1), -1, 1)
    return days, np.where(varied & (spread > 0), found, np.nan)


def return_correlations(bars: DataFrame) -> DataFrame:
    """Correlation of the daily returns of every two symbols of ``bars`` (``symbol``, ``bar_start``, ``close``).

    Returns ``symbol_a`` < ``symbol_b``, ``return_days`` and ``correlation``. Both symbols' returns run
    between the days on which both traded, so they always span the same time. The correlation is null with
    fewer than two returns, or if a symbol's returns are all equal. ``bars`` has one row per symbol and day.

    A symbol's closes are one row, bounded by the days of its history. Blocks of symbols meet in tasks of
    their own, so the days of a pair are never rows.
    """
    series = (bars.groupBy("symbol").agg(F.collect_list(F.struct(F.unix_date(F.to_date("bar_start")).alias("day"), "close")).alias("bars"))
              .select("symbol", F.col("bars.day").alias("days"), F.col("bars.close").alias("closes")))
    blocks = max(1, -(-bars.select("symbol").distinct().count() // BLOCK))
    own = series.withColumn("own", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = (own.withColumn("other", other)
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other"))

    def compared(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("symbol", ignore_index=True)
        days = np.unique(np.concatenate(tile["days"].to_list()))
        closes = np.full((len(tile), len(days)), np.nan)
        for row, (at, values) in enumerate(zip(tile["days"], tile["closes"])):
            closes[row, np.searchsorted(days, at)] = values
        names, block = tile["symbol"].to_numpy(), tile["own"].to_numpy()
        within = tile["i"].iat[0] == tile["j"].iat[0]
        found = [pd.DataFrame({"symbol_a": [], "symbol_b": [], "return_days": [], "correlation": []})]
        for row in range(len(tile) - 1):
            later = np.arange(row + 1, len(tile))
            later = later if within else later[block[later] != block[row]]
            if len(later):
                n, r = _correlated(closes[row], closes[later])
                found.append(pd.DataFrame({"symbol_a": names[row], "symbol_b": names[later], "return_days": n, "correlation": r}))
        return pd.concat(found[1:] or found)

    pairs = dealt.groupBy("i", "j").applyInPandas(compared, "symbol_a string, symbol_b string, return_days bigint, correlation double")
    return pairs.withColumn("correlation", F.when(~F.isnan("correlation"), F.col("correlation")))
