"""What the classifiers share: labelled texts and the logistic function."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int | None = None) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of all labelled documents, or of ``limit`` of them, spread by a hash of the id.

    Null labels are left out; a document labelled twice counts once, with its larger label.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    if limit is not None:  # only ids and labels are sorted, and those ``limit`` rows are few enough to broadcast
        chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
