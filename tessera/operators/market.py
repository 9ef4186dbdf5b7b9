"""Market-data lookups answered for whole request tables from landed quote, tick, statement,
rating and dividend tables.

Bars of a symbol and interval are built once, whatever periods are asked: requests share all whole bars,
and only the bar in which a period begins is built for that period, from the ticks after its bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.tools import INTERVALS, PERIODS, STATEMENT_TYPES, interval_value, str_arg, strip_ws
from tessera.session import materialize, work_dir

FIXED_INTERVAL_MINUTES = {"1m": 1, "2m": 2, "5m": 5, "15m": 15, "30m": 30, "60m": 60, "90m": 90,
                          "1h": 60, "1d": 1440, "5d": 7200}
CALENDAR_INTERVALS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}
# period -> (months, days) to step back from the last tick; ytd and max are handled apart
PERIOD_STEPS = {"1d": (0, 1), "5d": (0, 5), "1mo": (1, 0), "3mo": (3, 0), "6mo": (6, 0),
                "1y": (12, 0), "2y": (24, 0), "5y": (60, 0), "10y": (120, 0)}

MINUTE_MICROS = 60 * 1000 * 1000
DAY_MICROS = 24 * 60 * MINUTE_MICROS
REQUEST_FAILED = "Request failed"
#: A symbol's bars of one interval are dealt to so many join keys, so that no task answers all calls for a busy symbol.
SHARES = 16


def normalize_symbol(c: Column) -> Column:
    """Symbols match after trimming white space and upper-casing."""
    return F.upper(strip_ws(c))


# ---------------------------------------------------------------- ticks

def valid_price() -> Column:
    return F.col("price").isNotNull() & (F.col("price") > 0)


def clean_ticks(ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): each tick_id once; valid rows have a price above 0.

    Replayed rows are exact copies, so the price test runs before the de-duplication and is
    pushed into the scan.
    """
    good = ticks.where(valid_price()).dropDuplicates(["tick_id"])
    bad = ticks.where(~F.coalesce(valid_price(), F.lit(False))).dropDuplicates(["tick_id"])
    return good, bad


def _order_key() -> Column:
    return F.struct(F.col("ts"), F.col("tick_id"))


def ohlcv(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Open/high/low/close/volume and tick count of raw ticks per group.

    ``first``/``last`` keep the (ts, tick_id) of the opening and closing tick so partial bars
    can be merged again with :func:`merge_bars`.
    """
    k = _order_key()
    return df.groupBy(*keys).agg(
        F.min_by("price", k).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", k).alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("ticks"),
        F.min(k).alias("first"), F.max(k).alias("last"),
    )


def merge_bars(bars: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Merge partial bars (from :func:`ohlcv` or this function) into coarser ones."""
    return bars.groupBy(*keys).agg(
        F.min_by("open", F.col("first")).alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", F.col("last")).alias("close"),
        F.sum("volume").alias("volume"), F.sum("ticks").alias("ticks"),
        F.min("first").alias("first"), F.max("last").alias("last"),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of ``ts``, whatever the session's time zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant at which ``day`` begins in UTC."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * DAY_MICROS)


def minute_start(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MINUTE_MICROS) * MINUTE_MICROS)


def minute_bars(valid_ticks: DataFrame) -> DataFrame:
    """One partial bar per symbol and UTC minute."""
    return ohlcv(valid_ticks, ["symbol", minute_start(F.col("ts")).alias("minute")])


def bucket_start(ts: Column, interval: Column) -> Column:
    """Start of the bar holding ``ts`` for an interval code: fixed widths aligned to
    1970-01-01 UTC, weeks from Monday, months, and quarters from January."""
    micros = F.unix_micros(ts)
    out = None
    for code, minutes in FIXED_INTERVAL_MINUTES.items():
        w = minutes * MINUTE_MICROS
        e = F.timestamp_micros(F.floor(micros / w) * w)
        out = F.when(interval == code, e) if out is None else out.when(interval == code, e)
    for code, unit in CALENDAR_INTERVALS.items():
        out = out.when(interval == code, utc_midnight(F.trunc(utc_date(ts), unit)))
    return out


def finish_bars(bars: DataFrame) -> DataFrame:
    return bars.withColumn("volume", F.coalesce(F.col("volume"), F.lit(0)).cast("bigint"))


def daily_bars(valid_ticks: DataFrame) -> DataFrame:
    """Daily bars for every symbol over the whole history, with tick counts."""
    day = utc_midnight(utc_date(F.col("ts"))).alias("bar_start")
    return finish_bars(ohlcv(valid_ticks, ["symbol", day])).select(
        "symbol", "bar_start", "open", "high", "low", "close", "volume", "ticks")


# ---------------------------------------------------------------- requests

def _failed(calls: DataFrame) -> DataFrame:
    return calls.where(~F.col("valid")).select("call_id")


def _period_lower_bound(as_of: Column, period: Column) -> Column:
    """Lower bound of a period: ``as_of`` less calendar months and days (exclusive), or the start of the
    year for ``ytd`` (inclusive). ``max`` has none."""
    out = None
    time_of_day = F.pmod(F.unix_micros(as_of), F.lit(DAY_MICROS))
    for code, (months, days) in PERIOD_STEPS.items():
        day = F.date_sub(F.add_months(utc_date(as_of), -months), days)
        e = F.timestamp_micros(F.unix_date(day).cast("bigint") * DAY_MICROS + time_of_day)
        out = F.when(period == code, e) if out is None else out.when(period == code, e)
    return out.when(period == "ytd", utc_midnight(F.trunc(utc_date(as_of), "year")))


def stored_history(valid_ticks: DataFrame, asked: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(bars, periods): what answers history requests by equal symbol, period and interval codes.

    ``asked`` has the ``symbol``, ``period`` and ``interval`` of the requests to prepare for, once each; by default
    everything can be asked. ``bars`` has each symbol's whole bars of every interval (``period`` is empty),
    and the bar in which a period begins, cut to that period (``period`` is its code). ``periods`` has, per
    symbol, period and interval, the start of that first bar: a request's bars are its own first one and
    all whole ones after it. So however many periods are asked, a tick is counted once per interval.
    """
    spark, path = valid_ticks.sparkSession, work_dir(valid_ticks.sparkSession, "history-ticks")
    # a symbol's month lies together, so most bars are complete before they are shuffled
    (valid_ticks.select("symbol", "ts", "tick_id", "price", "volume")
     .repartition("symbol", F.trunc(utc_date(F.col("ts")), "month")).write.parquet(path))
    ticks = spark.read.parquet(path)
    as_of = ticks.groupBy("symbol").agg(F.max("ts").alias("as_of"))
    if asked is None:
        asked = (ticks.select("symbol").distinct().withColumn("period", F.explode(F.array(*map(F.lit, PERIODS))))
                 .withColumn("interval", F.explode(F.array(*map(F.lit, INTERVALS)))))
    periods = materialize(
        asked.join(as_of, "symbol").withColumn("lo", _period_lower_bound(F.col("as_of"), F.col("period")))
        .withColumn("begins", F.coalesce(bucket_start(F.col("lo"), F.col("interval")), F.timestamp_micros(F.lit(-2 ** 55)))))
    first = F.struct(F.lit("").alias("period"), F.min("begins").alias("begins"), F.lit(None).cast("timestamp").alias("lo"))
    widths = (periods.groupBy("symbol", "interval")
              .agg(F.array_append(F.collect_list(F.struct("period", "begins", "lo")), first).alias("cuts"))
              .groupBy("symbol").agg(F.collect_list(F.struct("interval", "cuts")).alias("widths")))
    tick = ["symbol", "ts", "tick_id", "price", "volume"]
    timed = ticks.join(widths, "symbol").select(*tick, F.inline("widths")).withColumn("bar_start", bucket_start(F.col("ts"), F.col("interval")))
    # a whole bar begins after the first bar of some period; the year to date includes its bound, other periods begin after it
    after = (F.col("ts") > F.col("lo")) | ((F.col("period") == "ytd") & (F.col("ts") == F.col("lo")))
    parts = timed.select(*tick, "interval", "bar_start", F.inline("cuts")).where(
        F.when(F.col("period") == "", F.col("bar_start") > F.col("begins")).otherwise((F.col("bar_start") == F.col("begins")) & after))
    bars = finish_bars(ohlcv(parts, ["symbol", "interval", "bar_start", "period"])).drop("ticks", "first", "last")
    return bars, periods.select("symbol", "period", "interval", "begins")


def period_bars(requests: DataFrame, bars: DataFrame, periods: DataFrame) -> DataFrame:
    """The bars of each of ``requests`` (``symbol``, ``period``, ``interval`` and more) from :func:`stored_history`."""
    begun = (requests.join(periods, ["symbol", "period", "interval"])
             .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))))
    parts = bars.withColumnRenamed("period", "part").withColumn("share", F.pmod(F.hash("bar_start"), F.lit(SHARES)))
    mine = ((F.col("part") == "") & (F.col("bar_start") > F.col("begins"))) | (F.col("part") == F.col("period"))
    return begun.join(parts, ["symbol", "interval", "share"]).where(mine).drop("share", "part", "begins")


def history_requests(calls: DataFrame) -> DataFrame:
    """``call_id``, the symbol as given and in normal form, period and interval of the valid ``get_stock_history`` calls."""
    return calls.where(F.col("valid")).select(
        "call_id", str_arg("symbol").alias("symbol_arg"),
        normalize_symbol(str_arg("symbol")).alias("symbol"),
        str_arg("period").alias("period"), interval_value().alias("interval"))


def history_errors(calls: DataFrame, periods: DataFrame) -> DataFrame:
    """One row with its ``error`` for each history call that fails or whose symbol has no ticks."""
    none = history_requests(calls).join(periods.select("symbol").distinct(), "symbol", "left_anti").select(
        "call_id", "symbol", "period", "interval",
        F.concat(F.lit("No historical data found for symbol: "), F.col("symbol_arg")).alias("error"))
    return none.unionByName(_failed(calls).withColumn("error", F.lit(REQUEST_FAILED)), allowMissingColumns=True)


def history_bars(calls: DataFrame, valid_ticks: DataFrame) -> DataFrame:
    """OHLCV bars for each validated ``get_stock_history`` call.

    ``as_of`` is the symbol's latest valid tick; kept ticks satisfy
    ``as_of - period < ts <= as_of`` (``ytd`` from 1 January inclusive, ``max`` everything). Calls
    that ask for the same symbol and interval share one set of bars.
    """
    requests = history_requests(calls)
    bars, periods = stored_history(valid_ticks, requests.select("symbol", "period", "interval").distinct())
    ok = period_bars(requests, bars, periods).select(
        "call_id", "symbol", "period", "interval", "bar_start", "open", "high", "low", "close",
        "volume", F.lit(None).cast("string").alias("error"))
    return ok.unionByName(history_errors(calls, periods), allowMissingColumns=True)


def stock_info(calls: DataFrame, quotes: DataFrame) -> DataFrame:
    """Company and quote fields per validated ``get_stock_info`` call, or a no-data error."""
    req = calls.where(F.col("valid")).select(
        "call_id", str_arg("symbol").alias("symbol_arg"), normalize_symbol(str_arg("symbol")).alias("symbol"))
    q = quotes.select(
        "symbol", F.col("shortName").alias("company_name"), "sector", "industry",
        F.col("marketCap").alias("market_cap"), F.col("currentPrice").alias("current_price"),
        F.col("trailingPE").alias("pe_ratio"), F.col("dividendYield").alias("dividend_yield"),
        F.col("fiftyTwoWeekHigh").alias("high_52w"), F.col("fiftyTwoWeekLow").alias("low_52w"),
        F.col("regularMarketPrice").isNotNull().alias("_has_price"))
    j = req.join(q, "symbol", "left")
    ok = F.coalesce(F.col("_has_price"), F.lit(False))
    fields = ["company_name", "sector", "industry", "market_cap", "current_price", "pe_ratio",
              "dividend_yield", "high_52w", "low_52w"]
    out = j.select("call_id", "symbol", *[F.when(ok, F.col(c)).alias(c) for c in fields],
                   F.when(~ok, F.concat(F.lit("No data found for symbol: "), F.col("symbol_arg"))).alias("error"))
    failed = _failed(calls).withColumn("error", F.lit(REQUEST_FAILED))
    return out.unionByName(failed, allowMissingColumns=True)


def financials(calls: DataFrame, statements: DataFrame) -> DataFrame:
    """Statement lines per validated ``get_financials`` call, with the fixed error texts."""
    st = str_arg("statement_type")
    bad_type = st.isNotNull() & ~st.isin(*STATEMENT_TYPES)
    c = calls.select("call_id", "valid", str_arg("symbol").alias("symbol_arg"),
                     normalize_symbol(str_arg("symbol")).alias("symbol"), st.alias("statement_type"),
                     bad_type.alias("_bad_type"))
    invalid_type = c.where(F.col("_bad_type")).select(
        "call_id", F.concat(F.lit("Invalid statement_type: "), F.col("statement_type"),
                            F.lit(". Use 'income', 'balance', or 'cashflow'")).alias("error"))
    failed = c.where(~F.col("_bad_type") & ~F.col("valid")).select("call_id", F.lit(REQUEST_FAILED).alias("error"))
    req = c.where(F.col("valid"))
    lines = (statements.dropDuplicates(["symbol", "statement_type", "period_end", "line_item"])
             .select("symbol", "statement_type", "period_end", "line_item",
                     F.when(~F.isnan("value"), F.col("value")).alias("value")))
    j = req.join(lines, ["symbol", "statement_type"], "left")
    found = j.where(F.col("line_item").isNotNull()).select(
        "call_id", "symbol", "statement_type", "period_end", "line_item", "value",
        F.lit(None).cast("string").alias("error"))
    missing = req.join(lines.select("symbol", "statement_type").distinct(), ["symbol", "statement_type"], "left_anti") \
        .select("call_id", F.concat(F.lit("No financial data found for symbol: "), F.col("symbol_arg")).alias("error"))
    return (found.unionByName(missing, allowMissingColumns=True)
            .unionByName(invalid_type, allowMissingColumns=True)
            .unionByName(failed, allowMissingColumns=True))


def _symbol_rows(calls: DataFrame, rows: DataFrame, columns: list[str], error_prefix: str) -> DataFrame:
    req = calls.where(F.col("valid")).select(
        "call_id", str_arg("symbol").alias("symbol_arg"), normalize_symbol(str_arg("symbol")).alias("symbol"))
    found = req.join(rows, "symbol", "inner").select("call_id", "symbol", *columns,
                                                    F.lit(None).cast("string").alias("error"))
    missing = req.join(rows.select("symbol").distinct(), "symbol", "left_anti").select(
        "call_id", "symbol", F.concat(F.lit(error_prefix), F.col("symbol_arg")).alias("error"))
    failed = _failed(calls).withColumn("error", F.lit(REQUEST_FAILED))
    return (found.unionByName(missing, allowMissingColumns=True)
            .unionByName(failed, allowMissingColumns=True))


def recommendations(calls: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct rating actions per validated ``get_recommendations`` call."""
    cols = ["rated_on", "firm", "rating", "prior_rating", "action"]
    return _symbol_rows(calls, ratings.select("symbol", *cols).distinct(), cols,
                        "No recommendations found for symbol: ")


def dividends(calls: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct dividend rows per validated ``get_dividends`` call (restatements kept)."""
    cols = ["ex_date", "dividend"]
    return _symbol_rows(calls, payments.select("symbol", *cols).distinct(), cols,
                        "No dividend data found for symbol: ")


def symbol_overview(quotes: DataFrame, valid_ticks: DataFrame, payments: DataFrame,
                    ratings: DataFrame) -> DataFrame:
    """One row per quoted symbol: quote fields, last trade, trailing-year dividends, rating count."""
    last = valid_ticks.groupBy("symbol").agg(F.max_by(F.struct("ts", "price"), _order_key()).alias("l"))
    base = quotes.select("symbol", F.col("shortName").alias("company_name"),
                         F.col("currentPrice").alias("current_price")).join(last, "symbol", "left")
    base = base.select("symbol", "company_name", "current_price", F.col("l.ts").alias("last_trade_ts"),
                       F.col("l.price").alias("last_trade_price"))
    day = utc_date(F.col("last_trade_ts"))
    divs = (payments.select("symbol", "ex_date", "dividend").distinct().alias("d")
            .join(base.select("symbol", day.alias("last_day")).alias("b"), "symbol")
            .where((F.col("ex_date") > F.add_months(F.col("last_day"), -12)) & (F.col("ex_date") <= F.col("last_day")))
            .groupBy("symbol").agg(F.sum("dividend").alias("trailing_dividends")))
    rates = ratings.distinct().groupBy("symbol").agg(F.count(F.lit(1)).alias("rating_actions"))
    return (base.join(divs, "symbol", "left").join(rates, "symbol", "left")
            .select("symbol", "company_name", "current_price", "last_trade_ts", "last_trade_price",
                    F.coalesce("trailing_dividends", F.lit(0.0)).alias("trailing_dividends"),
                    F.coalesce("rating_actions", F.lit(0)).cast("bigint").alias("rating_actions")))
