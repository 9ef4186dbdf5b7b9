"""Allow or block web pages by url: rules first, then a classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and path, fitted on a
small table of labelled urls.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.labelled import sigmoid

BUCKETS = 4096
LENGTHS = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a url; both empty if it is null or has no ``://``."""
    host = F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one.

    A rule is a verdict and a host with a path, like ``("block", "example.com/en/")``. It fits its
    host and all subdomains where the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, place in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = place.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, place).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def features(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of host and path, each marked with where it stands; digits are all alike."""
    row = np.zeros(BUCKETS, dtype=np.float32)
    for mark, text in (("h", f"^{host}$"), ("p", f"^{path}$")):
        text = "".join("0" if c.isdigit() else c for c in text)
        for n in LENGTHS:
            for i in range(len(text) - n + 1):
                row[zlib.crc32((mark + text[i: i + n]).encode()) % BUCKETS] = 1
    return row / max(1.0, np.sqrt(row.sum()))


def train(labelled: DataFrame) -> np.ndarray:
    """Weights from ``labelled`` (``host``, ``path``, ``verdict``), a table small enough for the driver.

    Rows with nulls are left out. Without any rows all urls score one half.
    """
    rows = labelled.dropna().orderBy("host", "path", "verdict").toPandas()
    weights = np.zeros(BUCKETS + 1)
    if rows.empty:
        return weights
    x = np.array([np.append(features(h, p), 1) for h, p in zip(rows["host"], rows["path"])])
    y = (rows["verdict"] == "block").to_numpy(dtype=float)
    for _ in range(300):
        slope = x.T @ (sigmoid(x @ weights) - y) / len(y) + 1e-4 * weights
        weights -= 4 * slope
    return weights


def blocked_probability(host: Column, path: Column, weights: np.ndarray) -> Column:
    """How likely a url is to be blocked, by its n-grams."""

    @F.pandas_udf("double")
    def _score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            yield pd.Series([float(sigmoid(features(h, p) @ weights[:-1] + weights[-1])) for h, p in zip(hosts, paths)], dtype="float64")

    return _score(host, path)


def judge(pages: DataFrame, rules: list[tuple[str, str]], sample: int = 4_000) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row of ``pages``.

    The classifier learns from at most ``sample`` different urls that the rules decide, and from the rules
    themselves. A null url has an empty host and path and is judged like any other without a rule.
    Repeated rows are kept, other columns ignored, and an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumn("rule", rule).withColumn("ruled", verdict)
    chosen = (ruled.where("ruled is not null").select("host", "path", F.col("ruled").alias("verdict")).distinct()
              .orderBy(F.xxhash64("host", "path"), "host", "path").limit(sample))
    own = pages.sparkSession.createDataFrame(
        [(place.partition("/")[0], "/" + place.partition("/")[2], decision) for decision, place in rules],
        "host string, path string, verdict string")
    weights = train(chosen.union(own))
    guess = F.when(blocked_probability(F.col("host"), F.col("path"), weights) >= 0.5, "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", "rule", F.coalesce("ruled", guess).alias("verdict"))
