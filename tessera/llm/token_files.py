"""Token ids on disk as compressed planes: a compact store for training loaders.

Documents lie in ascending ``doc_id`` order. Whole documents are gathered into rows of about
``ROW_IDS`` ids; a row's ids are cut into fixed-size blocks, each block is transposed into byte
planes (all first bytes, then all second bytes, ...) or bit planes, and each plane is compressed
with zstandard on its own: high planes of small ids are nearly constant and shrink to nothing.
The row also holds its chunk index: document ids and lengths, and its place in the order. Rows are
stored in Parquet, so any Hadoop filesystem can hold them and a retried task replaces its output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import stored as written
from tessera.llm.tokens import TextEncoder

BLOCK_IDS = 65_536
ROW_IDS = 1_000_000
FILE_SCHEMA = ("part int, row int, n_ids bigint, bits boolean, doc_ids array<bigint>, "
               "doc_lengths array<bigint>, planes array<binary>")
DOCUMENTS = "part int, row int, doc_id bigint, start_in_row bigint, n_tokens bigint, ids binary"


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of one block of unsigned 32-bit ids: 4 byte planes or 32 bit planes."""
    import zstandard

    octets = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        planes = np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1)
    else:
        planes = np.ascontiguousarray(octets.T)
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes], n: int, bits: bool = False) -> np.ndarray:
    """The ids of a block of ``n`` ids; inverse of ``to_planes``."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    rows = np.stack([np.frombuffer(unpack(p), dtype=np.uint8) for p in planes])
    if bits:
        rows = np.unpackbits(rows, axis=1, count=n)
        octets = np.packbits(rows.T, axis=1, bitorder="little")
    else:
        octets = np.ascontiguousarray(rows.T)
    return octets.reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                      bits: bool = False) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``), append ``end_id``, and write to ``path``.

    A null or empty text is the end id alone. Repeated ids keep all their rows, next to each
    other; null ids come first. Other columns are ignored. An empty table writes no rows.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer_json)
        end = np.uint32(end_id).tobytes()
        part, row, doc_ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def gathered() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            planes = [p for at in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[at: at + BLOCK_IDS], bits)]
            return pd.DataFrame({"part": [part], "row": [row], "n_ids": [len(ids)], "bits": [bits],
                                 "doc_ids": [doc_ids], "doc_lengths": [[len(t) // 4 for t in texts]],
                                 "planes": [planes]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                texts.append(encoder.encode(text) + end)
                held += len(texts[-1]) // 4
                if held >= ROW_IDS:
                    yield gathered()
                    row, doc_ids, texts, held = row + 1, [], [], 0
        if texts:
            yield gathered()

    (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(encoded, FILE_SCHEMA)
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit)."""
    stored = spark.read.schema(FILE_SCHEMA).parquet(path)

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                each = 32 if r.bits else 4
                sizes = [min(BLOCK_IDS, r.n_ids - at) for at in range(0, r.n_ids, BLOCK_IDS)]
                ids = np.concatenate([from_planes(r.planes[i * each: (i + 1) * each], n, r.bits)
                                      for i, n in enumerate(sizes)]).tobytes()
                ends = np.cumsum(r.doc_lengths)
                starts = ends - r.doc_lengths
                yield pd.DataFrame({
                    "part": r.part, "row": r.row, "doc_id": pd.array(r.doc_ids, dtype="Int64"),
                    "start_in_row": starts, "n_tokens": r.doc_lengths,
                    "ids": [ids[4 * a: 4 * b] for a, b in zip(starts, ends)]})

    # Starts come from the chunk index alone: sums per part, then per row within its part.
    index = stored.select("part", "row", "n_ids")
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("ids_in_part"))
    before = F.sum("ids_in_part").over(Window.orderBy("part")) - F.col("ids_in_part")
    parts = parts.select("part", before.alias("before_part"))
    rows = Window.partitionBy("part").orderBy("row")
    starts = (index.withColumn("before_row", F.sum("n_ids").over(rows) - F.col("n_ids"))
              .join(parts, "part").select("part", "row", (F.col("before_part") + F.col("before_row")).alias("before")))
    # written first, so that its true size decides whether the ids have to be shuffled to meet it
    starts = written(starts, "row-starts")
    return (stored.mapInPandas(decoded, DOCUMENTS).join(starts, ["part", "row"])
            .select("doc_id", (F.col("before") + F.col("start_in_row")).alias("start"), "n_tokens", "ids"))
