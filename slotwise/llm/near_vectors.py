"""All pairs of vectors at or above a cosine, by dual traversal of cover trees.

For unit vectors a cosine is a distance, so nested balls bound it.  Vectors
fall to the nearest of some sampled pivots; a pivot's ball covers its cell.
Cells whose balls lie too far apart are never compared; of the others, pieces
of bounded size meet in one task.  There each piece becomes a cover tree, whose
balls have half the radius on each level, and the trees are walked together:
two balls too far apart are skipped, two that lie close enough altogether are
linked in one step, others are opened, down to exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.bpe import small_batches
from slotwise.llm.common import stored
from slotwise.llm.components import connected_components

CELL = 4096
MAX_PIVOTS = 4096
LEAF = 64
SLACK = 1e-7  # wider than rounding errors of distances


@dataclass
class Ball:
    """A node of the tree: its points, their centre and the covering radius."""

    points: np.ndarray
    center: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)


def cover_tree(x: np.ndarray, points: np.ndarray | None = None) -> Ball:
    """Balls within balls over rows of ``x``, each level with at most half the
    radius of the one above.  Points that lie too far apart to share smaller
    balls stay together in a leaf."""
    points = np.arange(len(x)) if points is None else points
    center = x[points[0]]
    far = np.sqrt(np.maximum(((x[points] - center) ** 2).sum(axis=1), 0))
    ball = Ball(points, center, float(far.max()))
    if len(points) <= LEAF or ball.radius < SLACK:
        return ball
    rest, groups = points, []
    while len(rest) and len(groups) < LEAF:
        near = ((x[rest] - x[rest[0]]) ** 2).sum(axis=1) <= (ball.radius / 2) ** 2
        groups.append(rest[near])
        rest = rest[~near]
    if len(rest) > 0.9 * len(points) or len(groups) + len(rest) >= len(points):
        return ball
    ball.children = [cover_tree(x, g) for g in groups]
    if len(rest):
        ball.children.append(cover_tree(x, rest))
    return ball


class LinkFinder:
    """Links between the points of two pieces (or within one): how many each
    point has, copies counted, and which points hang together."""

    def __init__(self, x: np.ndarray, copies: np.ndarray, cosine: float):
        self.x, self.copies, self.cosine = x, copies, cosine
        self.reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
        self.links = np.zeros(len(x), np.int64)
        self.root = np.arange(len(x))
        self.pairs: list[np.ndarray] = []
        self.waiting = 0

    def walk(self, a: Ball, b: Ball) -> None:
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            apart = float(np.sqrt(((a.center - b.center) ** 2).sum()))
            if apart - a.radius - b.radius > self.reach + SLACK:
                continue
            if apart + a.radius + b.radius < self.reach - SLACK:
                self._link_all(a.points, b.points, a is b)
            elif a is b and a.children:
                stack += [(c, d) for i, c in enumerate(a.children) for d in a.children[i:]]
            elif a.children and (not b.children or a.radius >= b.radius):
                stack += [(c, b) for c in a.children]
            elif b.children:
                stack += [(a, c) for c in b.children]
            else:
                self._compare(a.points, b.points, a is b)

    def _link_all(self, a: np.ndarray, b: np.ndarray, same: bool) -> None:
        self.links[a] += self.copies[b].sum() - (self.copies[a] if same else 0)
        if not same:
            self.links[b] += self.copies[a].sum()
        everyone = np.concatenate([a, b])
        self._join(everyone, np.full(len(everyone), a[0]))

    def _compare(self, a: np.ndarray, b: np.ndarray, same: bool) -> None:
        for at in range(0, len(a), 512):
            rows = a[at:at + 512]
            i, j = np.nonzero(self.x[rows] @ self.x[b].T >= self.cosine)
            i, j = rows[i], b[j]
            if same:
                i, j = i[i < j], j[i < j]
            np.add.at(self.links, i, self.copies[j])
            np.add.at(self.links, j, self.copies[i])
            self._join(i, j)

    def _join(self, i: np.ndarray, j: np.ndarray) -> None:
        self.pairs.append(np.stack([i, j]))
        self.waiting += len(i)
        if self.waiting > 1_000_000:
            self.settle()

    def settle(self) -> np.ndarray:
        """Each point's smallest connected point, over all links so far."""
        if self.pairs:
            i, j = np.concatenate(self.pairs, axis=1)
            self.pairs, self.waiting = [], 0
            while len(i):
                a, b = self.root[i], self.root[j]
                open_ = a != b
                i, j, a, b = i[open_], j[open_], a[open_], b[open_]
                np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
                while (up := self.root[self.root]).tolist() != self.root.tolist():
                    self.root = up
        return self.root


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _cells(vectors: DataFrame, rows: int, cell_rows: int) -> DataFrame:
    """``vectors`` with the nearest pivot of the same label and length, and
    the distance to it.  Pivots are a bounded sample; the origin, from which
    every unit vector is 1 away, serves groups without one."""
    wanted = min(MAX_PIVOTS, rows // cell_rows)
    pivots: dict[tuple[int, int], list] = {}
    for k, r in enumerate(vectors.orderBy(F.xxhash64("id"), "id").limit(wanted).collect() if wanted else ()):
        pivots.setdefault((r["label"], len(r["unit"])), []).append((k, r["unit"]))
    ready = {key: (np.array([k for k, _ in found]), np.array([u for _, u in found])) for key, found in pivots.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4096):
            near, away, centers = [], [], []
            for label, unit in zip(batch.column("label").to_pylist(), batch.column("unit")):
                u = unit.values.to_numpy(zero_copy_only=False)
                numbers, at = ready.get((label, len(u)), (None, None))
                if numbers is None:
                    near.append(-1), away.append(1.0), centers.append(np.zeros(len(u)))
                else:
                    k = int(np.argmax(at @ u))
                    near.append(int(numbers[k])), away.append(float(np.sqrt(((at[k] - u) ** 2).sum()))), centers.append(at[k])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32()), pa.array(away, pa.float64()), pa.array(centers, pa.list_(pa.float64()))], [*batch.schema.names, "pivot", "away", "center"])

    return vectors.mapInArrow(assign, "id long, label long, copies long, unit array<double>, pivot int, away double, center array<double>")


def link_vectors(
    table: DataFrame, cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", cell_rows: int = CELL,
) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors at ``cosine`` or
    above with the same label) and ``component_id`` (smallest id reachable).

    Equal vectors are one point with a count, so their pairs are never made.
    Defined cases: vectors that are null, zero, or hold null or non-finite
    numbers link with nothing, nor do those with a null label or those of
    different lengths; repeated rows link with each other; vectors under a
    null or repeated id are compared like others, and a group has a null
    ``component_id`` only if all its ids are null; an empty table gives an
    empty result; other columns are not read.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    sound = F.col("label").isNotNull() & ~F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & (norm > 0) & (norm < float("inf"))
    usable = rows.filter(sound)
    # Each distinct vector gets a number of its own, by which the search goes.
    points = usable.groupBy("label", "vector").agg(F.min("id").alias("name"), F.count(F.lit(1)).alias("copies")).withColumn("norm", norm)
    points = stored(points.select(
        F.monotonically_increasing_id().alias("id"), "name", "label", "copies", F.transform("vector", lambda v: v / F.col("norm")).alias("unit"), "vector"), "points")
    placed = stored(_cells(points.drop("name", "vector"), points.count(), cell_rows), "cells")

    group = ["label", "length", "pivot"]
    placed = placed.withColumn("length", F.size("unit"))
    cells = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.max("away").alias("radius"), F.first("center").alias("center"))
    cells = cells.select(*group, F.ceil(F.col("rows") / cell_rows).cast("int").alias("pieces"), "radius", "center")
    a, b = (cells.select("label", "length", *[F.col(c).alias(f"{c}_{side}") for c in ("pivot", "pieces", "radius", "center")]) for side in "ab")
    apart = F.sqrt(F.aggregate(F.zip_with("center_a", "center_b", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, v: total + v))
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
    pairs = stored(a.join(b, ["label", "length"]).filter(F.col("pivot_a") <= F.col("pivot_b")).filter(apart <= F.col("radius_a") + F.col("radius_b") + reach)
                   .select("label", "length", "pivot_a", "pieces_a", "pivot_b", "pieces_b"), "cell-pairs")

    def sent(side: str, other: str) -> DataFrame:
        """Each vector of one side once for every piece of the other side."""
        own = F.pmod(F.xxhash64("id"), F.col(f"pieces_{side}")).cast("int")
        met = placed.join(pairs.withColumnRenamed(f"pivot_{side}", "pivot"), group).withColumn(f"pivot_{side}", F.col("pivot"))
        met = met.withColumn(f"piece_{side}", own).withColumn(f"piece_{other}", F.explode(F.sequence(F.lit(0), F.col(f"pieces_{other}") - 1)))
        order = F.col("piece_a") <= F.col("piece_b") if side == "a" else F.col("piece_a") < F.col("piece_b")
        return met.filter((F.col("pivot_a") < F.col("pivot_b")) | order).select(
            "label", "length", "pivot_a", "piece_a", "pivot_b", "piece_b", F.lit(side == "b").alias("second"), "id", "copies", "unit")

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        _, _, pivot_a, piece_a, pivot_b, piece_b = (k.as_py() for k in key)
        rows = rows.sort_by("id")
        ids, second = rows["id"].to_numpy(), rows["second"].to_numpy()
        finder = LinkFinder(_matrix(rows["unit"]), rows["copies"].to_numpy(), cosine)
        first = np.flatnonzero(~second)
        if (pivot_a, piece_a) == (pivot_b, piece_b):
            tree = cover_tree(finder.x, first)
            finder.walk(tree, tree)
        elif len(first) and len(first) < len(ids):
            finder.walk(cover_tree(finder.x, first), cover_tree(finder.x, np.flatnonzero(second)))
        root = finder.settle()
        some = np.flatnonzero(finder.links > 0)
        return pa.table({"id": ids[some], "links": finder.links[some], "root": ids[root[some]]})

    keys = ["label", "length", "pivot_a", "piece_a", "pivot_b", "piece_b"]
    found = sent("a", "b").unionByName(sent("b", "a")).groupBy(*keys).applyInArrow(compare, "id long, links long, root long")
    found = stored(found, "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    firsts = parts.join(points.select("id", "name"), "id").groupBy("component").agg(F.min("name").alias("first"))
    classes = points.join(counts, "id", "left").join(parts.join(firsts, "component"), "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("first", "name").alias("component_id"))
    linked = usable.join(classes, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.filter(~F.coalesce(sound, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("id", id_column)
