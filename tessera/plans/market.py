"""Market jobs over the landed quote, tick, statement, rating and dividend tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import market as M
from tessera.operators import correlations, returns
from tessera.operators.tools import calls_of, validate_calls
from tessera.session import work_dir
from tessera.session import materialize
from tessera.sources.landed import read_table
from tessera.sources.tables import read_version, write_version


def _calls(spark: SparkSession, tables_dir: str, tool: str) -> DataFrame:
    return materialize(calls_of(validate_calls(read_table(spark, tables_dir, "tool_calls")), tool))


def valid_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.clean_ticks(read_table(spark, tables_dir, "market_ticks"))[0]


def tick_replay_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean trade table; rows with invalid prices go to a quarantine table."""
    work = work_dir(spark, "ticks")
    good, bad = M.clean_ticks(read_table(spark, tables_dir, "market_ticks"))
    write_version(bad, f"{work}/quarantine")
    write_version(good.select("tick_id", "symbol", "ts", "price", "volume", "received_at"), f"{work}/ticks")
    return read_version(spark, f"{work}/ticks")


def daily_bars_all_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV bars with tick counts for every traded symbol."""
    return M.daily_bars(valid_ticks(spark, tables_dir))


def stock_history_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OHLCV bars for every logged history request."""
    return M.history_bars(_calls(spark, tables_dir, "get_stock_history"), valid_ticks(spark, tables_dir))


def stock_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote fields for every logged stock-info request."""
    return M.stock_info(_calls(spark, tables_dir, "get_stock_info"), read_table(spark, tables_dir, "stock_quotes"))


def financial_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines for every logged financials request."""
    return M.financials(_calls(spark, tables_dir, "get_financials"),
                        read_table(spark, tables_dir, "financial_statements"))


def analyst_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating actions for every logged recommendations request."""
    return M.recommendations(_calls(spark, tables_dir, "get_recommendations"),
                             read_table(spark, tables_dir, "analyst_ratings"))


def dividend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dividend rows for every logged dividends request."""
    return M.dividends(_calls(spark, tables_dir, "get_dividends"),
                       read_table(spark, tables_dir, "dividend_payments"))


def symbol_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per quoted symbol."""
    return M.symbol_overview(read_table(spark, tables_dir, "stock_quotes"), valid_ticks(spark, tables_dir),
                             read_table(spark, tables_dir, "dividend_payments"),
                             read_table(spark, tables_dir, "analyst_ratings"))


def _stored_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(daily_bars_all_symbols(spark, tables_dir))


def rating_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the price moved around every analyst rating action."""
    return returns.rating_price_moves(read_table(spark, tables_dir, "analyst_ratings"),
                                      _stored_daily_bars(spark, tables_dir))


def total_return_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dividend-adjusted closes and growth of one unit invested, for every symbol."""
    return returns.total_returns(_stored_daily_bars(spark, tables_dir),
                                 read_table(spark, tables_dir, "dividend_payments"))


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the daily returns of every two traded symbols move together."""
    return correlations.return_correlations(_stored_daily_bars(spark, tables_dir))


def fundamentals_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth, margin, debt and cash yield of every quoted symbol."""
    return returns.fundamentals(read_table(spark, tables_dir, "stock_quotes"),
                                read_table(spark, tables_dir, "financial_statements"))
