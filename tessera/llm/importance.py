"""Draw documents that look like a target collection, by importance resampling on hashed n-grams.

After Xie et al., "Data Selection for Language Models via Importance Resampling". A text's separators
collapse to single spaces. An overlapped regular-expression scan with look-arounds at the word
boundaries then gives every run of words as one span, whose CRC picks a bucket. How much likelier a bucket
is in the target than in the documents is its gain; a document's weight is the sum of its gains.
Adding Gumbel noise to the weights and taking the highest draws without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import stored
from tessera.operators.ranking import positions_within_groups

# Bytes of one word: ASCII digits and letters, and everything outside ASCII. Letters become lower case.
_WORD = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
_FOLDED = bytes(c if c in _WORD else 32 for c in bytes(range(256)).lower())
_SPACES = regex.compile(rb" +")


def run_pattern(words: int) -> regex.Pattern:
    """Matches ``words`` whole consecutive words; scan with ``overlapped=True`` for every such run."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (words - 1))


def features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``texts`` (``id``, ``text``) as ``id``, its number of ``words``, and the ``buckets`` of all its features."""
    kind = np.min_scalar_type(buckets - 1)

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = [run_pattern(n) for n in range(1, longest + 1)]
        for batch in batches:
            words, found = [], []
            for text in batch["text"]:
                line = _SPACES.sub(b" ", (text or b"").translate(_FOLDED))
                runs = [np.fromiter((crc32(m[0]) for m in p.finditer(line, overlapped=True)), dtype=np.uint32) for p in patterns]
                words.append(len(runs[0]))
                found.append((np.concatenate(runs) % buckets).astype(kind).tobytes())
            yield pd.DataFrame({"id": batch["id"].array, "words": words, "buckets": found})

    return (texts.select("id", F.col("text").cast("string").cast("binary").alias("text"))
            .mapInPandas(scanned, f"id {texts.schema['id'].dataType.simpleString()}, words bigint, buckets binary"))


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for own in batch["buckets"]:
                total += np.bincount(np.frombuffer(own, dtype=kind), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    rows = found.select("buckets").mapInPandas(counted, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the documents."""
    size, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array([floor(1000 * log((t + 1) * (all_documents + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Weigh the documents of ``docs`` (``doc_id``, ``text``) towards the texts of ``target`` (``text``) and draw some.

    Features are runs of 1 to ``longest`` words. Of the documents with at least ``least_words`` words,
    ``percent`` hundredths (rounded down) are drawn: those with the highest ``score``, ties to the
    smaller ``doc_id``. The noise of a score is a hash of ``seed`` and the id, so a draw can be repeated.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the first one drawn,
    null if not drawn) for every row. Null and empty texts have no features and weigh 0. Rows without
    an id have no score and are never drawn; repeated rows are weighed and drawn one by one. Other
    columns are ignored, and either table may be empty.
    """
    found = stored(features(docs.select(F.col("doc_id").cast("bigint").alias("id"), "text"), longest, buckets), "features")
    wanted = features(target.select(F.lit(0).alias("id"), "text"), longest, buckets)
    gain = gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets))
    kind = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("bigint")
    def weight(own: pd.Series) -> pd.Series:
        return pd.Series([int(gain[np.frombuffer(b, dtype=kind)].sum()) for b in own], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(2.0 ** 32))))
    scored = stored(found.select(F.col("id").alias("doc_id"), "words", (F.length("buckets") / kind.itemsize).cast("bigint").alias("n_features"),
                                 weight("buckets").alias("weight"), F.monotonically_increasing_id().alias("row"), F.lit(0).alias("all"), "id")
                    .withColumn("score", F.col("weight") + noise).drop("id"), "weights")
    able = (F.col("words") >= least_words) & F.col("score").isNotNull()
    drawn = scored.where(able).count() * percent // 100
    ranked = positions_within_groups(scored.where(able), "all", [F.desc("score"), F.asc("doc_id"), F.asc("row")], "rank", kind="bigint")
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
            .unionByName(scored.where(~able).select(*columns, F.lit(None).cast("bigint").alias("rank"))))
