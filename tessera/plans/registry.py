"""Registry lookups and landed-payload jobs over the tool-call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tessera.operators import registry as R
from tessera.operators.tools import calls_of, validate_calls
from tessera.session import work_dir
from tessera.session import materialize
from tessera.sources.landed import read_table
from tessera.sources.tables import write_version


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_calls(read_table(spark, tables_dir, "tool_calls"))


def _calls(spark: SparkSession, tables_dir: str, tool: str) -> DataFrame:
    return materialize(calls_of(_validated(spark, tables_dir), tool))


def companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registry_companies")


def company_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register profile for every logged profile request."""
    return R.company_profile(_calls(spark, tables_dir, "get_company_profile"), companies(spark, tables_dir))


def company_officers_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A page of officers for every logged officers request."""
    return R.company_officers(_calls(spark, tables_dir, "get_company_officers"), companies(spark, tables_dir),
                              read_table(spark, tables_dir, "company_officers"))


def filing_history_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A page of filings for every logged filing-history request."""
    return R.filing_history(_calls(spark, tables_dir, "get_filing_history"), companies(spark, tables_dir),
                            read_table(spark, tables_dir, "company_filings"))


def company_dossier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile with officer and filing totals for every logged profile request."""
    return R.company_dossier(_calls(spark, tables_dir, "get_company_profile"), companies(spark, tables_dir),
                             read_table(spark, tables_dir, "company_officers"),
                             read_table(spark, tables_dir, "company_filings"))


def officers_in_office_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many officers each company had in office at any time."""
    return R.officers_in_office(read_table(spark, tables_dir, "company_officers"))


def filing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings of all companies by category, type and year, with every subtotal."""
    return R.filing_totals(read_table(spark, tables_dir, "company_filings"))


def _landed(spark: SparkSession, tables_dir: str, tool: str) -> DataFrame:
    calls = read_table(spark, tables_dir, "tool_calls").dropDuplicates(["call_id"])
    return calls.where((F.col("tool") == tool) & F.col("response").isNotNull())
