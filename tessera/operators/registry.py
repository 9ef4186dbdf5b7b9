"""Company-registry lookups answered for whole request tables with joins and windows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.operators.ranking import positions_within_groups
from tessera.operators.tools import int_arg, str_arg, strip_ws
from tessera.session import materialize

REQUEST_FAILED = "Request failed"
NOT_FOUND = "HTTP 404"
#: Companies, and searches for them, that one task compares with each other.
BLOCK_COMPANIES, BLOCK_SEARCHES = 100_000, 5_000


def normalize_company_number(c: Column) -> Column:
    """Trim and upper-case; an all-digit number shorter than eight is zero-padded to eight."""
    s = F.upper(strip_ws(c))
    return F.when(s.rlike(r"^[0-9]+$") & (F.char_length(s) < 8), F.lpad(s, 8, "0")).otherwise(s)


def _failed(calls: DataFrame) -> DataFrame:
    return calls.where(~F.col("valid")).select("call_id", F.lit(REQUEST_FAILED).alias("error"))


def _number_requests(calls: DataFrame, items_default: int | None = None) -> DataFrame:
    cols = ["call_id", normalize_company_number(str_arg("company_number")).alias("company_number")]
    if items_default is not None:
        cols += [F.coalesce(int_arg("items_per_page"), F.lit(items_default)).alias("items_per_page"),
                 F.coalesce(int_arg("start_index"), F.lit(0)).alias("start_index")]
    return calls.where(F.col("valid")).select(*cols)


def company_profile(calls: DataFrame, companies: DataFrame) -> DataFrame:
    """The register row for each validated profile call, or ``HTTP 404``."""
    req = _number_requests(calls)
    fields = ["title", "company_status", "company_type", "date_of_creation", "date_of_cessation",
              "address_snippet", "registered_office", "sic_codes"]
    reg = companies.select("company_number", *fields, F.lit(True).alias("_found"))
    j = req.join(reg, "company_number", "left")
    out = j.select("call_id", "company_number", *fields,
                   F.when(F.col("_found").isNull(), F.lit(NOT_FOUND)).alias("error"))
    return out.unionByName(_failed(calls), allowMissingColumns=True)


def _best_titles(companies: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
    """Of one block's companies, as many of each search's best matches as its pages reach to.

    The first row of a search also has the number of all its ``matches`` in the block.
    """
    out = {"query": [], "company_number": [], "likeness": [], "matches": []}
    if len(companies) and len(searches):
        companies = companies.sort_values("company_number", ignore_index=True)
        numbers = companies["company_number"].to_numpy()
        titles = companies.groupby("title").indices
        holders = companies["words"].explode().dropna()
        holders = {word: rows.to_numpy() for word, rows in holders.index.to_series().groupby(holders.to_numpy())}
        for query, last in zip(searches["query"], searches["last"]):
            likeness = np.zeros(len(companies), dtype=np.int32)
            for word in set(query.split(" ")):
                if word in holders:
                    likeness[holders[word]] += 2
            # the same title shares all words, so it comes first if it counts for a little more
            likeness[titles.get(query, [])] += likeness[titles.get(query, [])] > 0
            levels = np.bincount(likeness)
            matches = int(levels[1:].sum())
            if not matches:
                continue
            hits = []
            for level in range(len(levels) - 1, 0, -1):
                if levels[level] and len(hits) < last:
                    hits += np.flatnonzero(likeness == level)[:last - len(hits)].tolist()
            out["query"] += [query] * len(hits)
            out["company_number"] += list(numbers[hits])
            out["likeness"] += likeness[hits].tolist()
            out["matches"] += [matches] + [0] * (len(hits) - 1)
    return pd.DataFrame(out, dtype=object)  # also without rows, a column of lists or strings stays one


def _paged_listing(calls: DataFrame, companies: DataFrame, rows: DataFrame, id_col: str,
                   date_col: str, fields: list[str], items_default: int) -> DataFrame:
    """A page of a company's rows per call, newest ``date_col`` first (NULL last), then id.

    Rows are ranked once per company (split across tasks, see
    :func:`~tessera.operators.ranking.positions_within_groups`); each call then takes its
    position range in the join condition, so a hot company's list is sorted once, not per call.
    """
    req = _number_requests(calls, items_default)
    known = req.join(companies.select("company_number"), "company_number", "left_semi")
    unknown = req.join(companies.select("company_number"), "company_number", "left_anti").select(
        "call_id", F.lit(NOT_FOUND).alias("error"))
    asked = known.select("company_number").distinct()
    distinct_rows = rows.join(asked, "company_number", "left_semi").dropDuplicates([id_col])
    ranked = positions_within_groups(distinct_rows.select("company_number", id_col, *fields), "company_number",
                                     [F.col(date_col).desc_nulls_last(), F.col(id_col)])
    totals = distinct_rows.groupBy("company_number").agg(F.count(F.lit(1)).cast("int").alias("total_results"))
    r, k = known.alias("r"), ranked.alias("k")
    page = r.join(k, (F.col("r.company_number") == F.col("k.company_number"))
                  & (F.col("k.position") > F.col("r.start_index"))
                  & (F.col("k.position") <= F.col("r.start_index") + F.col("r.items_per_page")))
    page = page.select("r.call_id", F.col("k.position").cast("int").alias("position"),
                       *[F.col(f"k.{c}") for c in [id_col] + fields])
    base = known.join(totals, "company_number", "left").select(
        "call_id", F.coalesce("total_results", F.lit(0)).alias("total_results"))
    out = base.join(page, "call_id", "left").withColumn("error", F.lit(None).cast("string"))
    return (out.unionByName(unknown, allowMissingColumns=True)
            .unionByName(_failed(calls), allowMissingColumns=True)
            .select("call_id", "position", id_col, *fields, "total_results", "error"))


def company_officers(calls: DataFrame, companies: DataFrame, officers: DataFrame,
                     items_per_page: int = 35) -> DataFrame:
    """One page of officers per validated call, newest appointment first."""
    return _paged_listing(calls, companies, officers, "officer_id", "appointed_on",
                          ["name", "officer_role", "appointed_on", "resigned_on"], items_per_page)


def filing_history(calls: DataFrame, companies: DataFrame, filings: DataFrame,
                   items_per_page: int = 25) -> DataFrame:
    """One page of filings per validated call, newest filing first."""
    return _paged_listing(calls, companies, filings, "filing_id", "filing_date",
                          ["filing_date", "filing_type", "category", "description"], items_per_page)


def company_dossier(calls: DataFrame, companies: DataFrame, officers: DataFrame,
                    filings: DataFrame) -> DataFrame:
    """Profile plus officer and filing totals per validated profile call."""
    req = _number_requests(calls)
    reg = companies.select("company_number", "title", "company_status")
    off = (officers.join(reg.select("company_number"), "company_number", "left_semi")
           .groupBy("company_number", "officer_id")
           .agg(F.max(F.col("resigned_on").isNull().cast("int")).alias("active"))
           .groupBy("company_number")
           .agg(F.count(F.lit(1)).alias("officers"), F.sum("active").alias("active_officers")))
    fil = (filings.join(reg.select("company_number"), "company_number", "left_semi")
           .groupBy("company_number")
           .agg(F.count_distinct("filing_id").alias("filings"), F.max("filing_date").alias("latest_filing_date")))
    j = req.join(reg.withColumn("_found", F.lit(True)), "company_number", "left") \
        .join(off, "company_number", "left").join(fil, "company_number", "left")
    found = F.col("_found").isNotNull()
    z = lambda c: F.when(found, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    out = j.select("call_id", F.when(found, F.col("company_number")).alias("company_number"), "title", "company_status",
                   z("officers").alias("officers"), z("active_officers").alias("active_officers"),
                   z("filings").alias("filings"), "latest_filing_date",
                   F.when(~found, F.lit(NOT_FOUND)).alias("error"))
    return out.unionByName(_failed(calls), allowMissingColumns=True)


def officers_in_office(officers: DataFrame) -> DataFrame:
    """Number of appointments in office per company over time, as the longest periods with the same number.

    Each appointment adds one on its first day and takes one off on the day it ends. Days are added up
    before they are put in order, so a company never has more rows to sort than there are days.
    """
    counted = officers.dropDuplicates(["officer_id"]).where(
        F.col("appointed_on").isNotNull() & (F.col("resigned_on").isNull() | (F.col("resigned_on") > F.col("appointed_on"))))
    steps = (counted.select("company_number", F.explode(F.array(
                F.struct(F.col("appointed_on").alias("day"), F.lit(1).alias("step")),
                F.struct(F.col("resigned_on").alias("day"), F.lit(-1).alias("step")))).alias("e"))
             .where("e.day IS NOT NULL").groupBy("company_number", F.col("e.day").alias("valid_from"))
             .agg(F.sum("e.step").alias("step")).where("step != 0"))
    days = Window.partitionBy("company_number").orderBy("valid_from")
    return steps.select("company_number", "valid_from", F.lead("valid_from").over(days).alias("valid_to"),
                        F.sum("step").over(days).alias("officers"))


def filing_totals(filings: DataFrame) -> DataFrame:
    """Filings and companies for every choice of category, type and year, named in ``grouped_by``.

    Filings are first counted per company and finest group, so the subtotals start from far fewer rows.
    """
    columns = ["category", "filing_type", "year"]
    counted = (filings.dropDuplicates(["filing_id"]).withColumn("year", F.year("filing_date"))
               .groupBy(*columns, "company_number").agg(F.count(F.lit(1)).alias("n")))
    totals = [F.coalesce(F.sum("n"), F.lit(0)).alias("filings"), F.count_distinct("company_number").alias("companies")]
    choices = [[c for i, c in enumerate(columns) if chosen >> i & 1] for chosen in range(1, 8)]
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns])
    subtotals = counted.groupingSets(choices, *columns).agg(names.alias("grouped_by"), *totals)
    grand = counted.agg(*totals).withColumn("grouped_by", F.lit(""))  # there even without any filing
    return subtotals.unionByName(grand, allowMissingColumns=True).select("grouped_by", *columns, "filings", "companies")
