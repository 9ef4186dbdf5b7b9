"""Near-duplicate documents by a multi-index Hamming join over b-bit MinHash signatures.

1. A document's set of word shingles is hashed; documents with equal sets form one class.
2. A class has a signature of ``CHUNKS * CHUNK`` MinHash values of 16 bits each. The share of values
   in which two signatures differ estimates how far their sets differ.
3. The signature is cut into chunks (multi-index hashing, Norouzi et al., 2012). If two signatures
   differ in fewer than ``CHUNKS * (ERRORS + 1)`` values, then by the pigeonhole principle some chunk
   differs in at most ``ERRORS``; every chunk is indexed once for each way to leave that many values
   out, so equal keys find all such pairs. At a similarity of 0.8, a pair has no common key with a
   probability below 3 in a million.
4. Members of a key are compared with one member first, by signature, and form families. Members that
   are not in its family (strays) then meet the whole key. So every pair to be found lies within one family.
5. Within a family, links are confirmed on the full sets, as products of incidence matrices. A large
   family is cut into blocks, each with the family's first member. Only what that leaves unconnected meets
   the whole family, and blocks return links between groups, so their number grows with the documents
   and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components, smallest_reachable, stored
from tessera.llm.memo import Memo

CHUNKS, CHUNK, ERRORS = 10, 5, 1
#: Signatures that differ in more values than this are not compared in full. At a similarity of
#: 0.8, one pair in ten million differs in so many.
FARTHEST = 25
#: Larger keys and families are compared in blocks of about so many documents or so many shingles.
BLOCK = 1_000
BLOCK_SHINGLES = 2_000_000
#: Keys with no more members are compared by a join.
FEW = 16
STRIP = 4_096


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: bytes | None, width: int, memo: Memo) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words; fewer words are one run."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    w = np.frombuffer(b"".join(map(memo.__getitem__, words)), dtype=np.uint64)
    width = min(width, len(w))
    n = len(w) - width + 1
    h = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        h = _mixed(h * np.uint64(0x9E3779B97F4A7C15) + w[i: i + n])
    h.sort()
    return h[np.append(True, h[1:] != h[:-1])]


def _signature(sets: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value that each random linear permutation gives the set."""
    low = (sets >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(seeds.shape[1], 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 50_000):  # bounds the array for very long texts
        values = low[at: at + 50_000] * seeds[0][:, None] + seeds[1][:, None]
        np.minimum(smallest, values.min(axis=1), out=smallest)
    return (smallest & 0xFFFF).astype(np.uint16)  # the high bits of a minimum are mostly zero


def _seeds() -> np.ndarray:
    """An odd factor and a shift for each of the permutations."""
    seeds = np.random.default_rng(5).integers(0, 1 << 32, (2, CHUNKS * CHUNK), dtype=np.uint32)
    seeds[0] |= 1
    return seeds


def signed(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit ``print`` of the set and its ``signature``, per document."""

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo, seeds = Memo(xxhash.xxh3_64_digest), _seeds()
        for batch in batches:
            sets = [shingles(t, width, memo) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].array, "n_shingles": [len(s) for s in sets],
                "print": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "signature": [_signature(s, seeds).tobytes() if len(s) else None for s in sets]})

    return (docs.where(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary").alias("text"))
            .mapInPandas(made, "doc_id bigint, n_shingles bigint, print binary, signature binary"))


def _keys(classes: DataFrame) -> DataFrame:
    """One row per class and index key: every chunk with ``ERRORS`` of its values left out."""

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = [np.array(c) for c in combinations(range(CHUNK), CHUNK - ERRORS)]
        for batch in batches:
            s = np.frombuffer(b"".join(batch["signature"]), dtype=np.uint16).reshape(-1, CHUNKS, CHUNK)
            keys = []
            for chunk in range(CHUNKS):
                for way, places in enumerate(kept):
                    h = np.full(len(s), chunk * len(kept) + way, dtype=np.uint64)
                    for place in places:
                        h = _mixed(h * np.uint64(0x9E3779B97F4A7C15) + s[:, chunk, place])
                    keys.append(h.view(np.int64))
            yield pd.DataFrame({"key": np.concatenate(keys),
                                "id": np.tile(batch["id"].to_numpy(), len(keys))})

    return classes.select("id", "signature").mapInPandas(made, "key bigint, id bigint")


def _differing(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one != other).sum(axis=-1)


def _close(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs whose signatures are near enough and whose set sizes allow the similarity."""

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), dtype=np.uint16).reshape(len(s), -1) for s in (a, b))
        return pd.Series(_differing(x, y) <= FARTHEST)

    # stored first, so that Spark knows how few they are and need not shuffle all signatures, twice at that
    pairs = stored(pairs, "pairs")
    paired = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    classes = stored(classes.select("id", "n", "signature").join(paired, "id", "left_semi"), "paired-classes")
    one = classes.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("signature").alias("sa"))
    other = classes.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("signature").alias("sb"))
    return pairs.join(one, "a").join(other, "b").where(near("sa", "sb")).select("a", "b")


def _links_in(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the ``left`` and ``right`` ones of the full sets that are similar enough."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = found[column] > 1  # the others are in no intersection
    place = np.cumsum(found > 1) - 1
    column, owner = place[column[common]], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(left), len(right)), dtype=np.float32)  # counts stay far below 2^24
    for at in range(0, int((found > 1).sum()), STRIP):
        some = slice(*np.searchsorted(column, [at, at + STRIP]))
        present = np.zeros((len(sets), STRIP), dtype=np.float32)
        present[owner[some], column[some] - at] = 1
        shared += present[left] @ present[right].T
    i, j = np.nonzero(100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared))
    return left[i], right[j]


def _group_links(one: np.ndarray, other: np.ndarray) -> pd.DataFrame:
    """Links between groups, once each, from the groups of linked documents."""
    return pd.DataFrame({"a": np.maximum(one, other), "b": np.minimum(one, other)}).query("a != b").drop_duplicates()


def _strays_meet_all(members: DataFrame, kind: str, blocks: Column) -> DataFrame:
    """Deal out each ``kind`` of rows so that its strays meet all its rows: strays as ``left``, all as ``right``.

    A task gets one block of strays and one of all rows, told apart by ``i`` and ``j``.
    """
    counted = stored(members.groupBy(kind).agg(blocks.alias("blocks"), F.ceil(F.count_if("stray") / BLOCK).cast("int").alias("i_blocks"))
                     .where("i_blocks > 0"), "stray-blocks")
    rows = members.join(counted, kind).withColumn("at", F.xxhash64("id"))
    left = (rows.where("stray").withColumn("i", F.pmod("at", "i_blocks").cast("int"))
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    right = (rows.withColumn("j", F.pmod("at", "blocks").cast("int"))
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("i_blocks") - 1))))
    return (left.withColumn("left", F.lit(True)).unionByName(right.withColumn("left", F.lit(False)))
            .drop("at", "blocks", "i_blocks", "stray"))


def _confirmed(families: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect the similar members of each family (``id``, ``n`` shingles, ``family``), by their full sets.

    Small families share a task's batch. Large ones are cut into blocks, with the first member in each.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").cast("binary").alias("text"))

    def with_sets(rows: DataFrame) -> DataFrame:
        def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            memo = Memo(xxhash.xxh3_64_digest)
            for batch in batches:
                batch["text"] = [shingles(t, width, memo).tobytes() for t in batch["text"]]
                yield batch.rename(columns={"text": "set"})

        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        return rows.mapInPandas(made, f"{kinds.replace('text binary', 'set binary')}")

    def sets_of(tile: pd.DataFrame) -> list[np.ndarray]:
        return [np.frombuffer(s, dtype=np.uint64) for s in tile["set"]]

    def compared(batch: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        for _, tile in batch.groupby("family"):
            ids, every = tile["id"].to_numpy(), np.arange(len(tile))
            to = smallest_reachable(ids, [_links_in(sets_of(tile), every, every, percent)])
            found.append(pd.DataFrame({"a": ids[to != ids], "b": to[to != ids]}))
        return pd.concat(found)

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    # stored first, so that Spark knows its size and need not shuffle all texts for a few near copies
    wanted = stored(families.join(families.groupBy("family").agg(blocks.alias("blocks")), "family"), "families")
    members = stored(wanted.join(texts, "id"), "family-texts")  # large families are compared twice
    batches = members.count() // BLOCK + 1
    last = F.col("blocks") - 1
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (with_sets(members)
             .withColumn("block", F.explode(F.when(F.col("id") == F.col("family"), F.sequence(F.lit(0), last)).otherwise(F.array(own))))
             .withColumn("large", last > 0)
             .withColumn("batch", F.when(last > 0, F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(batches)))))
    links = stored(dealt.groupBy("large", "batch", "block").applyInPandas(compared, "a bigint, b bigint"), "links-in-blocks")

    large = members.where("blocks > 1").select("id", "n", "family")
    if large.isEmpty():
        return links
    texts = members.where("blocks > 1").select("id", "text").dropDuplicates(["id"])
    groups = components(links).withColumnRenamed("node", "id")
    large = (large.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
             .withColumn("stray", F.col("component") != F.col("family")))

    def met(tile: pd.DataFrame) -> pd.DataFrame:
        left, group = tile["left"].to_numpy(), tile["component"].to_numpy()
        a, b = _links_in(sets_of(tile), np.flatnonzero(left), np.flatnonzero(~left), percent)
        return _group_links(group[a], group[b])

    strays = _strays_meet_all(large, "family", blocks).select("id", "family", "i", "j", "left", "component")
    return links.union(with_sets(strays.join(texts, "id")).groupBy("family", "i", "j").applyInPandas(met, "a bigint, b bigint"))


def _across_groups(keys: DataFrame, groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between groups that hold near pairs with a common key (``key``, ``id``, ``first``)."""
    grouped = (keys.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("key", "id", "first", F.coalesce("component", "id").alias("component")))
    mixed = (grouped.groupBy("key").agg(F.count("*").alias("rows"), F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.max(F.when(F.col("id") == F.col("first"), F.col("component"))).alias("main"))
             .where("low < high").select("key", "rows", "main"))
    members = stored(grouped.join(mixed, "key"), "mixed-keys")
    few, many = members.where(F.col("rows") <= FEW), members.where(F.col("rows") > FEW)
    one, other = few.select("key", F.col("id").alias("a"), F.col("component").alias("ca")), few.select(
        "key", F.col("id").alias("b"), F.col("component").alias("cb"))
    pairs = one.join(other, "key").where("a > b and ca != cb").select("a", "b").distinct()
    many = many.select("key", "id", "component", (F.col("component") != F.col("main")).alias("stray"))
    met = stored(_strays_meet_all(many, "key", F.ceil(F.count("*") / BLOCK).cast("int")), "strays").join(classes.select("id", "signature"), "id")

    def compared(tile: pd.DataFrame) -> pd.DataFrame:
        s = np.frombuffer(b"".join(tile["signature"]), dtype=np.uint16).reshape(len(tile), -1)
        left, group = tile["left"].to_numpy(), tile["component"].to_numpy()
        right = np.flatnonzero(~left)
        found = [_group_links(group[:0], group[:0])]
        for i in np.flatnonzero(left):
            near = group[right[_differing(s[right], s[i]) <= FARTHEST]]
            found.append(_group_links(np.full(len(near), group[i]), near))
        return pd.concat(found).drop_duplicates()

    return _close(pairs, classes).union(met.groupBy("key", "i", "j").applyInPandas(compared, "a bigint, b bigint")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id``, ``text``) whose shingle sets overlap.

    Two documents are linked if their common shingles are at least ``percent`` hundredths of all
    shingles in either. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable over links. Words are separated by ASCII white space and compared without
    ASCII case. A null or blank text has no shingles and is linked with nothing. Rows with a null
    ``doc_id`` are left out, other columns ignored; an empty table gives no rows.
    """
    prints = stored(signed(docs, width), "signatures")
    some = prints.where("n_shingles > 0")
    classes = stored(some.groupBy("print").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"),
                                               F.first("signature").alias("signature")), "classes")
    keys = _keys(classes)
    shared = (keys.groupBy("key").agg(F.count("*").alias("rows"), F.min("id").alias("first"))
              .where("rows > 1").select("key", "first"))
    keys = stored(keys.join(shared, "key"), "shared-keys")  # most keys have one member and go here
    first = (keys.where("id != first").select(F.greatest("id", "first").alias("a"), F.least("id", "first").alias("b")).distinct())
    near = stored(_close(first, classes), "near-pairs")
    families = components(near)
    rest = stored(_across_groups(keys, families, classes), "near-pairs")
    if not rest.isEmpty():
        families = components(near.union(rest))
    families = families.select(F.col("node").alias("id"), F.col("component").alias("family"))
    families = families.union(families.select("family", "family").distinct())
    groups = components(_confirmed(families.join(classes.select("id", "n"), "id"), docs, width, percent))
    groups = classes.select("id", "print").join(groups.withColumnRenamed("node", "id"), "id", "left")
    found = groups.select("print", F.coalesce("component", "id").alias("component_id"))
    return (some.select("doc_id", "n_shingles", "print").join(found, "print").drop("print")
            .unionByName(prints.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))
