"""Groups of texts with nearly the same word shingles, by a count-vector R-tree.

The shingles of a text are hashed into groups; the counts per group make a
point.  Two texts share at most the sum of the smaller counts, so a tree of
boxes over the points rules out most pairs, and those left are verified on
their full shingle sets.

One tree over the corpus would not prune: with hundreds of shingles to a text,
nearly all points are about equally far apart.  So texts first meet by
min-hashes: each has 26 keys, each of two independent minima over its shingles,
and pairs that share no key are never looked at.  A pair at the threshold of
three quarters misses all keys once in two billion, more similar ones less often.

Groups of copies stay cheap: equal sets count as one, every text is first
verified against one centre only, and the tree searches what is still
separate.  What the centre tells about two texts (distances obey the triangle
inequality) rules out more pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.bpe import small_batches
from slotwise.llm.common import merge_join, shuffle_partitions, stored, unused_name
from slotwise.llm.components import connected_components

WORDS = 5
PERCENT = 75
KEYS, MINIMA = 26, 2
ALIKE = 19  # of the 52 minima; a pair at the threshold has 39 in common, and fewer than 19 once in a billion
GROUPS = 128
LEAF = 32
CENTER_ROWS = 2000


class _WordHashes(dict):
    def __init__(self):
        from xxhash import xxh3_64_intdigest

        self.hash = xxh3_64_intdigest

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        self[word] = found = self.hash(word)
        return found


class Shingler:
    """Sets of hashed shingles; remembers the hashes of recent words."""

    def __init__(self, words: int):
        self.words = words
        self.known = _WordHashes()

    def __call__(self, text: bytes | None) -> np.ndarray:
        """Sorted distinct shingles of a text; a shorter text is one shingle."""
        words = (text or b"").lower().split()  # on bytes: only A-Z, and only ASCII white space
        if not words:
            return np.zeros(0, "<u8")
        hashes = np.fromiter(map(self.known.__getitem__, words), "<u8", len(words))
        size = min(self.words, len(words))
        total = np.full(len(words) - size + 1, size, "<u8")
        for k in range(size):
            total = (total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(words) - size + 1 + k]
        total = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(total ^ (total >> np.uint64(32)))


def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(20).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _keys(shingles: np.ndarray, factors: np.ndarray) -> tuple[list[int], bytes]:
    """Keys that similar sets are likely to share, and a byte of each minimum."""
    minima = np.min([(factors[:, None] * shingles[i:i + 4096]).min(axis=1) for i in range(0, len(shingles), 4096)], axis=0).reshape(KEYS, MINIMA)
    mixed = np.arange(KEYS, dtype=np.uint64)
    for k in range(MINIMA):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + minima[:, k]
    return mixed.view(np.int64).tolist(), (minima * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.uint8).tobytes()


class CountTree:
    """R-tree over count vectors, packed by halving along the widest side."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.leaves: list[np.ndarray] = []
        todo = [np.arange(len(counts))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            part = counts[rows]
            side = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
            rows = rows[np.argsort(part[:, side], kind="stable")]
            todo += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
        self.high = np.array([counts[rows].max(axis=0) for rows in self.leaves])
        self.least = np.array([counts[rows].sum(axis=1).min() for rows in self.leaves])

    def search(self, row: int, percent: int) -> np.ndarray:
        """Later rows that may be similar enough to ``row``: with sizes a and b
        the overlap must reach ``percent * (a + b) / (100 + percent)``."""
        own, size = self.counts[row], int(self.counts[row].sum())
        open_ = np.flatnonzero((100 + percent) * np.minimum(own, self.high).sum(axis=1) >= percent * (size + self.least))
        if not len(open_):
            return open_
        rows = np.concatenate([self.leaves[k] for k in open_])
        rows = rows[rows > row]
        found = self.counts[rows]
        return rows[(100 + percent) * np.minimum(own, found).sum(axis=1) >= percent * (size + found.sum(axis=1))]


def _code(text_column: str) -> Column:
    """A digest of the text, which finds it again whatever its document's id."""
    return F.unhex(F.md5(F.col(text_column).cast("binary")))


def shingle_sets(docs: DataFrame, id_column: str, text_column: str, words: int = WORDS) -> DataFrame:
    """Per document: id, the text's code, ``n_shingles``, a digest of the set,
    keys and counts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        shingler, factors = Shingler(words), _factors(KEYS * MINIMA)
        for batch in small_batches(batches):
            sizes, digests, keys, marks, counts = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                s = shingler(text)
                sizes.append(len(s))
                digests.append(xxhash.xxh3_128_digest(s.tobytes()))
                found, mark = _keys(s, factors) if len(s) else ([], b"")
                keys.append(found), marks.append(mark)
                counts.append(np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=GROUPS).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary()), pa.array(counts, pa.binary())], ["id", "code", "n_shingles", "digest", "keys", "marks", "counts"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"), _code(text_column).alias("code"))
    return texts.mapInArrow(describe, "id long, code binary, n_shingles long, digest binary, keys array<long>, marks binary, counts binary")


def verify(pairs: DataFrame, texts: DataFrame, words: int = WORDS) -> DataFrame:
    """``a, b, common, either``: sizes of intersection and union for each pair.

    The texts of all ``b`` are sent to their ``a``.  A centre of many pairs is
    sent to several places, with a bounded number of partners in each."""
    pieces = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / CENTER_ROWS).cast("int").alias("pieces"))
    placed = merge_join(pairs, pieces, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("pieces")).cast("int").alias("piece"))
    partners = merge_join(placed, texts.withColumnRenamed("id", "b"), "b").select("a", "piece", F.lit(True).alias("partner"), "b", "text")
    centers = merge_join(pieces, texts.withColumnRenamed("id", "a"), "a").select("a", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), F.lit(False).alias("partner"), F.col("a").alias("b"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, center = Shingler(words), np.zeros(0, "<u8")
        for batch in small_batches(batches):
            out = []
            for a, partner, b, text in zip(*(batch.column(c).to_pylist() for c in ("a", "partner", "b", "text"))):
                s = shingler(text)
                if not partner:  # comes before its partners
                    center = s
                    continue
                common = len(np.intersect1d(center, s, assume_unique=True))
                out.append((a, b, common, len(center) + len(s) - common))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(4)], ["a", "b", "common", "either"])

    rows = centers.unionByName(partners).repartition("a", "piece").sortWithinPartitions("a", "piece", "partner")
    return rows.mapInArrow(compare, "a long, b long, common long, either long")


def _separate_pairs(members: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs ``a, b`` that share a key, lie in different components and pass
    the tree's and the centre's bounds; with ``nearest``, for each text only
    the one whose counts overlap most."""

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("key", "ascending"), ("id", "ascending")])
        key, ids, part, center, away = (rows[c].to_numpy() for c in ("key", "id", "component", "center", "away"))
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u4").reshape(-1, GROUPS).astype(np.int64)
        keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(-1, KEYS)
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(-1, KEYS * MINIMA)
        edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
        found: list[np.ndarray] = []
        for at, end in zip(edges, edges[1:]):
            tree = CountTree(counts[at:end])
            for row in range(end - at - 1):
                i = at + row
                j = at + tree.search(row, percent)
                j = j[part[j] != part[i]]
                j = j[(center[j] != center[i]) | (np.abs(away[j] - away[i]) <= 1 - percent / 100 + 1e-9)]
                j = j[(marks[j] == marks[i]).sum(axis=1) >= ALIKE]
                j = j[keys[j, (keys[j] == keys[i]).argmax(axis=1)] == key[i]]  # a pair counts under its first shared key
                if nearest and len(j) > 1:
                    j = j[[int(np.argmax(np.minimum(counts[i], counts[j]).sum(axis=1)))]]
                if len(j):
                    found.append(np.stack([np.full(len(j), ids[i]), ids[j]]))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": a, "b": b})

    shards = shuffle_partitions(members.sparkSession)
    return members.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")).applyInArrow(lambda key, rows: search(rows), "a long, b long").distinct()


def _label_texts(docs: DataFrame, percent: int, words: int, id_column: str, text_column: str) -> DataFrame:
    """One row per document: ``id``, ``code``, ``n_shingles`` and ``first``, the
    id and code of the document with the smallest id in its group.

    Each distinct shingle set gets a number of its own, by which the search
    goes; ids of documents may be null or repeated."""
    sets = stored(shingle_sets(docs, id_column, text_column, words), "sets")
    name = F.struct(F.isnull("id").alias("nameless"), "id", "code").alias("name")
    distinct = sets.filter("n_shingles > 0").groupBy("digest").agg(F.min(F.struct(name, "keys", "marks", "counts")).alias("p"))
    points = stored(distinct.select("digest", "p.*").withColumn("id", F.monotonically_increasing_id()), "points")

    keyed = points.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("center")).filter("members > 1")
    members = stored(merge_join(keyed, shared, "key").select("key", "id", "center"), "members")
    wanted = merge_join(members.select("id").distinct(), points.select("id", "name.code"), "id")
    texts = docs.select(_code(text_column).alias("code"), F.col(text_column).cast("binary").alias("text")).dropDuplicates(["code"])
    texts = stored(merge_join(texts, wanted, "code").select("id", "text"), "texts")

    # First each text against one centre: of the smallest ids under its keys,
    # the one that comes up most often.
    often = members.filter("center < id").groupBy("id", "center").agg(F.count(F.lit(1)).alias("times"))
    centers = often.groupBy("id").agg(F.max(F.struct("times", -F.col("center"))).alias("best")).select((-F.col("best.col2")).alias("a"), F.col("id").alias("b"))
    checked = stored(verify(centers, texts, words), "checked")
    similar = (100 * F.col("common") >= percent * F.col("either"))
    links = checked.filter(similar).select("a", "b")
    away = checked.select(F.col("b").alias("id"), F.col("a").alias("center"), (1 - F.col("common") / F.col("either")).alias("away"))

    # Then what is still separate: the nearest candidate of each text, then all.
    for nearest in (True, False):
        parts = connected_components(links).withColumnRenamed("node", "id")
        labelled = merge_join(members.select("key", "id"), parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
        open_ = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key")
        rows = merge_join(merge_join(merge_join(labelled, open_, "key"), points.select("id", "keys", "marks", "counts"), "id"), away, "id", "left").select(
            "key", "id", "component", F.coalesce("center", "id").alias("center"), F.coalesce("away", F.lit(0.0)).alias("away"), "keys", "marks", "counts")
        pairs = stored(_separate_pairs(rows, percent, nearest), "pairs")
        found = stored(verify(pairs, texts, words).filter(similar).select("a", "b"), "links")
        links = links.unionByName(found)

    parts = connected_components(links).withColumnRenamed("node", "id")
    firsts = stored(merge_join(parts, points.select("id", "name"), "id").groupBy("component").agg(F.min("name").alias("first")), "firsts")
    classes = merge_join(points, merge_join(parts, firsts, "component").select("id", "first"), "id", "left").select("digest", F.coalesce("first", "name").alias("first"))
    documents = sets.select("id", "code", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    return merge_join(documents, classes, "digest", "left").drop("digest")


def group_texts(docs: DataFrame, percent: int = PERCENT, words: int = WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the
    smallest id reachable over links.  Texts link when their sets of distinct
    shingles have ``percent`` of their union in common.

    Defined cases: null texts and those without words have no shingles and
    link with nothing; a text of fewer words than a shingle is one shingle;
    repeated rows group together; texts under a null or repeated id are grouped
    like others, and a group has a null ``component_id`` only if all its ids
    are null; an empty table gives an empty result; other columns are not read.
    """
    labelled = _label_texts(docs, percent, words, id_column, text_column)
    return labelled.select(F.col("id").alias(id_column), "n_shingles", F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"))


def keep_one_of_each(
    docs: DataFrame, percent: int = PERCENT, words: int = WORDS, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """The row of ``docs`` with the smallest id of each group.  Rows without
    words are in no group and all stay, but repeated rows stay once."""
    own, code, gone, number = (unused_name(docs, x) for x in ("own", "code", "gone", "number"))
    labelled = _label_texts(docs, percent, words, id_column, text_column)
    others = labelled.filter(F.col("first").isNotNull() & ~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("code") == F.col("first.code"))))
    dropped = others.select(F.col("id").alias(own), F.col("code").alias(gone)).distinct()
    rows = docs.withColumn(code, _code(text_column))
    left = rows.join(dropped, F.col(id_column).cast("long").eqNullSafe(F.col(own)) & (F.col(code) == F.col(gone)), "left_anti")
    wordless = ~F.coalesce(F.col(text_column).cast("string").rlike(r"[^ \t\n\r\x0B\f]"), F.lit(False))
    left = left.withColumn(number, F.when(F.col(id_column).isNull() & wordless, F.monotonically_increasing_id()))
    return left.dropDuplicates([id_column, code, number]).select(*docs.columns)
