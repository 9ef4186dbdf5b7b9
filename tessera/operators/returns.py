"""Investment analysis from daily bars, ratings, dividends and statements.

Windows here run over one symbol's calendar days, so their size is bounded by the length of the
history, however many ticks, ratings or requests a symbol has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.market import utc_date

RATING_COLUMNS = ["symbol", "rated_on", "firm", "rating", "prior_rating", "action"]


def latest_closes(bars: DataFrame, asked: DataFrame) -> DataFrame:
    """``symbol, day, bar_day, close`` of the latest bar on or before each asked (symbol, day).

    Days before a symbol's first bar have a null ``bar_day`` and ``close``.
    """
    days = asked.where("symbol is not null and day is not null").select("symbol", "day").distinct()
    marks = (bars.select("symbol", utc_date(F.col("bar_start")).alias("day"), "close", F.lit(False).alias("asked"))
             .unionByName(days.withColumn("asked", F.lit(True)), allowMissingColumns=True))
    bar = F.when(~F.col("asked"), F.struct("day", "close"))
    latest = F.last(bar, ignorenulls=True).over(Window.partitionBy("symbol").orderBy("day"))
    return (marks.withColumn("latest", latest).where("asked")
            .select("symbol", "day", F.col("latest.day").alias("bar_day"), F.col("latest.close").alias("close")))


def rating_price_moves(ratings: DataFrame, bars: DataFrame, days: int = 30) -> DataFrame:
    """Each distinct rating action with the last close before it and the last one within ``days`` after."""
    acts = (ratings.select(*RATING_COLUMNS).distinct()
            .withColumn("eve", F.date_sub("rated_on", 1)).withColumn("until", F.date_add("rated_on", days)))
    asked = acts.select("symbol", F.explode(F.array("eve", "until")).alias("day"))
    closes = latest_closes(bars, asked)
    before = closes.select("symbol", F.col("day").alias("eve"), F.col("close").alias("price_before"))
    after = closes.select("symbol", F.col("day").alias("until"), "bar_day", "close")
    return (acts.join(before, ["symbol", "eve"], "left").join(after, ["symbol", "until"], "left")
            .withColumn("price_after", F.when(F.col("bar_day") >= F.col("rated_on"), F.col("close")))
            .select(*RATING_COLUMNS, "price_before", "price_after",
                    (F.col("price_after") / F.col("price_before")).alias("change")))


def dividend_factors(payments: DataFrame, bars: DataFrame) -> DataFrame:
    """``symbol, day, factor``: what each ex-dividend date takes off the closes before it.

    A date counts between two bars. Of several amounts on one date the largest that lies between
    zero and the last close before the date counts.
    """
    paid = payments.select("symbol", "ex_date", "dividend").withColumn("day", F.date_sub("ex_date", 1))
    last_bar = bars.groupBy("symbol").agg(utc_date(F.max("bar_start")).alias("last_day"))
    return (paid.join(latest_closes(bars, paid), ["symbol", "day"]).join(last_bar, "symbol")
            .where((F.col("ex_date") <= F.col("last_day")) & (F.col("dividend") > 0) & (F.col("dividend") < F.col("close")))
            .groupBy("symbol", F.col("ex_date").alias("day"))
            .agg((1 - F.max(F.col("dividend") / F.col("close"))).alias("factor")))


def total_returns(bars: DataFrame, payments: DataFrame) -> DataFrame:
    """Daily closes adjusted for later dividends, and the growth of one unit invested at the start."""
    own = bars.select("symbol", "bar_start", utc_date(F.col("bar_start")).alias("day"), "close")
    marks = own.unionByName(dividend_factors(payments, bars), allowMissingColumns=True)
    later = (Window.partitionBy("symbol").orderBy(F.unix_date("day").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    adjusted = F.col("close") * F.coalesce(F.product("factor").over(later), F.lit(1.0))
    first = F.first("adjusted_close").over(Window.partitionBy("symbol").orderBy("bar_start"))
    return (marks.withColumn("adjusted_close", adjusted).where("bar_start is not null")
            .select("symbol", "bar_start", "close", "adjusted_close", (F.col("adjusted_close") / first).alias("growth")))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def fundamentals(quotes: DataFrame, statements: DataFrame) -> DataFrame:
    """Growth, margin, debt and cash yield of every quoted symbol in its latest year with revenue."""

    def line(statement: str, item: str) -> Column:
        wanted = (F.col("statement_type") == statement) & (F.col("line_item") == item) & ~F.isnan("value")
        return F.max(F.when(wanted, F.col("value")))

    years = (statements.groupBy("symbol", "period_end")
             .agg(line("income", "Total Revenue").alias("revenue"), line("income", "Net Income").alias("income"),
                  line("balance", "Long Term Debt").alias("debt"), line("balance", "Stockholders Equity").alias("equity"),
                  line("cashflow", "Free Cash Flow").alias("cash"))
             .where("revenue is not null"))
    newest_first = Window.partitionBy("symbol").orderBy(F.col("period_end").desc())
    latest = (years.withColumn("earlier", F.lead("revenue").over(newest_first))
              .withColumn("place", F.row_number().over(newest_first)).where("place = 1"))
    revenue, earlier = F.col("revenue"), F.col("earlier")
    return (quotes.dropDuplicates(["symbol"]).join(latest, "symbol", "left")
            .select("symbol", F.col("shortName").alias("company_name"), "sector", "period_end", "revenue",
                    _ratio(revenue - earlier, earlier).alias("revenue_growth"),
                    _ratio(F.col("income"), revenue).alias("net_margin"),
                    _ratio(F.col("debt"), F.col("equity")).alias("debt_to_equity"),
                    _ratio(F.col("cash"), F.col("marketCap")).alias("cash_yield")))
