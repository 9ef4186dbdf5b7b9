"""Logged tool calls: argument parsing, validation against each tool's parameters, routing.

Arguments are JSON text. They are parsed once into a VARIANT, so every check sees the real JSON
type of a member (a JSON integer and the string ``"10"`` are told apart, a boolean must be a
JSON boolean) with native expressions only. A bad call is marked and quarantined with its
reason; it never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_RUN

# Values the tools accept (exact case).
PERIODS = ["1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max"]
INTERVALS = ["1m", "2m", "5m", "15m", "30m", "60m", "90m", "1h", "1d", "5d", "1wk", "1mo", "3mo"]
STATEMENT_TYPES = ["income", "balance", "cashflow"]
TOPICS = ["general", "news", "finance"]
DEPTHS = ["basic", "advanced"]
FORMATS = ["markdown", "text"]

REGISTRY_TOOLS = ["get_company_profile", "get_company_officers", "get_filing_history"]
SYMBOL_TOOLS = ["get_stock_info", "get_recommendations", "get_dividends", "get_stock_history",
                "get_financials"]
WEB_SEARCH_BOOLEANS = ["auto_parameters", "include_answer", "include_raw_content",
                       "include_images", "include_image_descriptions", "include_favicon"]
WEB_EXTRACT_BOOLEANS = ["include_images", "include_favicon", "include_usage"]
ALL_TOOLS = ["search_companies"] + REGISTRY_TOOLS + SYMBOL_TOOLS + ["web_search", "web_extract"]

_ARGS = "_args"
_A = "_a"

# Members any tool reads; each is extracted once per call into the ``_a`` struct.
MEMBERS = ["query", "items_per_page", "start_index", "company_number", "symbol", "period",
           "interval_val", "interval", "statement_type", "topic", "search_depth", "max_results",
           "chunks_per_source", "urls", "extract_depth", "format", "timeout",
           "auto_parameters", "include_answer", "include_raw_content", "include_images",
           "include_image_descriptions", "include_favicon", "include_usage"]


def _extract(name: str) -> list[Column]:
    v = F.col(_ARGS)
    t = F.expr(f"schema_of_variant(variant_get({_ARGS}, '$.{name}'))")
    text = F.try_variant_get(v, f"$.{name}", "string")
    # a whole number within 64 bits; 10.0 is a DECIMAL(2,0)
    is_int = (t == "BIGINT") | ((t == "STRING") & text.rlike(r"^[0-9]+$"))
    return [
        t.alias(f"{name}__t"),
        F.when(t == "STRING", text).alias(f"{name}__s"),
        F.when(is_int, F.try_variant_get(v, f"$.{name}", "bigint")).alias(f"{name}__i"),
        F.when(t == "BOOLEAN", F.try_variant_get(v, f"$.{name}", "boolean")).alias(f"{name}__b"),
    ]


def parsed(calls: DataFrame) -> DataFrame:
    """Distinct calls (copies share a ``call_id``) with arguments parsed into a VARIANT and every
    member's JSON type and typed value extracted once into the ``_a`` struct."""
    p = calls.dropDuplicates(["call_id"]).withColumn(_ARGS, F.try_parse_json("arguments"))
    fields = [c for name in MEMBERS for c in _extract(name)]
    return p.withColumn(_A, F.struct(F.expr(f"schema_of_variant({_ARGS})").alias("root__t"), *fields))


def member_type(name: str) -> Column:
    """JSON type of a member: STRING, BIGINT, DECIMAL(..), BOOLEAN, ARRAY<..>, OBJECT<..>,
    VOID for a JSON null, NULL when absent."""
    return F.col(f"{_A}.{name}__t")


def present(name: str) -> Column:
    """The member exists and is not JSON null."""
    t = member_type(name)
    return t.isNotNull() & (t != "VOID")


def str_arg(name: str) -> Column:
    """A member's value when it is a JSON string, else NULL."""
    return F.col(f"{_A}.{name}__s")


def int_arg(name: str) -> Column:
    """A member as an integer: a JSON integer or a string of digits; NULL otherwise."""
    return F.col(f"{_A}.{name}__i")


def bool_arg(name: str) -> Column:
    """A member's value when it is a JSON boolean, else NULL."""
    return F.col(f"{_A}.{name}__b")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def non_blank(c: Column) -> Column:
    return c.isNotNull() & (strip_ws(c) != "")


def _opt(name: str, ok: Column) -> Column:
    """An optional member passes when absent/null or when ``ok`` holds."""
    return ~present(name) | F.coalesce(ok, F.lit(False))


def _req(ok: Column) -> Column:
    return F.coalesce(ok, F.lit(False))


def _in(c: Column, values: list[str]) -> Column:
    return c.isin(*values)


def interval_value() -> Column:
    """``interval_val`` when given, else ``interval``."""
    return F.when(present("interval_val"), str_arg("interval_val")).otherwise(str_arg("interval"))


def _rules() -> list[tuple[list[str], str, Column]]:
    """(tools, reason, condition that must hold)."""
    ipp, start = int_arg("items_per_page"), int_arg("start_index")
    booleans_ok = lambda names: [(n, _opt(n, bool_arg(n).isNotNull())) for n in names]
    rules = [
        (["search_companies"], "query must be a string with a letter or digit",
         _req(str_arg("query").rlike(r"[\p{L}\p{Nd}]"))),
        (["search_companies"], "items_per_page must be an integer 1..100",
         _opt("items_per_page", ipp.between(1, 100))),
        (REGISTRY_TOOLS, "company_number must be a non-blank string",
         _req(non_blank(str_arg("company_number")))),
        (["get_company_officers", "get_filing_history"], "items_per_page must be an integer >= 1",
         _opt("items_per_page", ipp >= 1)),
        (["search_companies", "get_company_officers", "get_filing_history"],
         "start_index must be an integer >= 0", _opt("start_index", start >= 0)),
        (SYMBOL_TOOLS, "symbol must be a non-blank string", _req(non_blank(str_arg("symbol")))),
        (["get_stock_history"], "period is not a supported period", _req(_in(str_arg("period"), PERIODS))),
        (["get_stock_history"], "interval is not a supported interval",
         _req(_in(interval_value(), INTERVALS))),
        (["get_financials"], "statement_type must be income, balance or cashflow",
         _req(_in(str_arg("statement_type"), STATEMENT_TYPES))),
        (["web_search"], "query must be a non-blank string", _req(non_blank(str_arg("query")))),
        (["web_search"], "topic must be general, news or finance", _opt("topic", _in(str_arg("topic"), TOPICS))),
        (["web_search"], "search_depth must be basic or advanced",
         _opt("search_depth", _in(str_arg("search_depth"), DEPTHS))),
        (["web_search"], "max_results must be an integer 0..20",
         _opt("max_results", int_arg("max_results").between(0, 20))),
        (["web_search", "web_extract"], "chunks_per_source must be an integer 1..3",
         _opt("chunks_per_source", int_arg("chunks_per_source").between(1, 3))),
        (["web_extract"], "urls must be a non-empty array of strings",
         _req((member_type("urls") == "ARRAY<STRING>")
              & (F.size(F.try_variant_get(F.col(_ARGS), "$.urls", "array<string>")) > 0))),
        (["web_extract"], "query must be a string", _opt("query", str_arg("query").isNotNull())),
        (["web_extract"], "extract_depth must be basic or advanced",
         _opt("extract_depth", _in(str_arg("extract_depth"), DEPTHS))),
        (["web_extract"], "format must be markdown or text", _opt("format", _in(str_arg("format"), FORMATS))),
    ]
    for name, ok in booleans_ok(WEB_SEARCH_BOOLEANS):
        rules.append((["web_search"], f"{name} must be a JSON boolean", ok))
    for name, ok in booleans_ok(WEB_EXTRACT_BOOLEANS):
        rules.append((["web_extract"], f"{name} must be a JSON boolean", ok))
    return rules


def invalid_reason() -> Column:
    """First failed rule of a parsed call, or NULL when the call is valid."""
    is_object = F.col(f"{_A}.root__t").startswith("OBJECT")
    reason = (F.when(~F.col("tool").isin(*ALL_TOOLS), F.lit("unknown tool"))
              .when(F.col(_ARGS).isNull() | ~is_object, F.lit("arguments are not a JSON object")))
    for tools, text, ok in _rules():
        reason = reason.when(F.col("tool").isin(*tools) & ~ok, F.lit(text))
    return reason


def validate_calls(calls: DataFrame) -> DataFrame:
    """Every distinct call with its parsed arguments, ``valid`` and ``reason``."""
    p = parsed(calls)
    return p.withColumn("reason", invalid_reason()).withColumn("valid", F.col("reason").isNull())


def calls_of(validated: DataFrame, tool: str) -> DataFrame:
    """The validated calls of one tool."""
    return validated.where(F.col("tool") == tool)
