"""Feature hashing of text into fixed-width unit vectors (Weinberger et al., 2009).

Tokens are lower-cased runs of letters and digits. A token's bucket is the first four bytes of
the MD5 digest of its UTF-8 form, read as an unsigned big-endian integer, modulo ``dim``; the
vector counts tokens per bucket and is scaled to unit Euclidean length (all zeros without
tokens). Tokenising and hashing run natively; only the per-row bincount-and-normalise step runs
in an Arrow-batched pandas UDF, because a 256-way count is O(tokens x dim) as a native
higher-order function and O(tokens) in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import tokens

DEFAULT_DIM = 256


def token_bucket(token: Column, dim: int = DEFAULT_DIM) -> Column:
    """Bucket of one token: first 32 bits of its MD5, big-endian unsigned, modulo ``dim``."""
    first32 = F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint")
    return (first32 % F.lit(dim)).cast("int")


def token_buckets(text: Column, dim: int = DEFAULT_DIM) -> Column:
    """``array<int>``: the bucket of every token of ``text``, in order (empty for NULL)."""
    return F.transform(tokens(text), lambda t: token_bucket(t, dim))


def _counts_to_unit(dim: int):
    @F.pandas_udf("array<float>")
    def _unit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for buckets in batches:
            n = len(buckets)
            lens = np.fromiter((0 if b is None else len(b) for b in buckets), dtype=np.int64, count=n)
            parts = [np.asarray(b, dtype=np.int64) for b in buckets if b is not None and len(b)]
            flat = np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)
            # one bincount for the whole batch: row r's bucket b lands in cell r * dim + b
            rows = np.repeat(np.arange(n, dtype=np.int64), lens)
            counts = np.bincount(rows * dim + flat, minlength=n * dim).reshape(n, dim).astype(np.float64)
            norms = np.sqrt((counts * counts).sum(axis=1))
            norms[norms == 0] = 1.0
            yield pd.Series(list((counts / norms[:, None]).astype(np.float32)))

    return _unit


def hashed_embedding(text: Column, dim: int = DEFAULT_DIM) -> Column:
    """``array<float>`` of length ``dim``: unit-length hashed token counts of ``text``."""
    return _counts_to_unit(dim)(token_buckets(text, dim))
