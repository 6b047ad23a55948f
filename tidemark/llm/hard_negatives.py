"""Finds hard negatives: vectors of another label that score close to an anchor's positives.

All vectors are indexed in a tree of split points. A vector belongs to its nearest
split point at every level, and each split point knows the range of its distances
to the vectors of every sibling. An anchor looks for scores in a window, which is
a ring of distances around it; a sibling is passed over if, by the triangle
inequality, its range cannot meet that ring. The leaves that remain are compared in
full, so nothing is missed. The tree is made from a bounded sample; the sample also
gives each anchor a first bound for its best scores, which narrows the ring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: Vectors that the tree is made from.
SAMPLE = 4096
#: Children of a node, and sampled vectors in a leaf that is not split further.
BRANCHES, LEAF_SAMPLE = 12, 64
#: Vectors that a task compares anchors with at a time. Larger leaves are dealt over several tasks.
LEAF_VECTORS = 8192
#: Anchors compared at a time.
ANCHORS = 256
POSITIVES, NEGATIVES = 5, 10
#: The window for the scores of negatives, in hundredths of the positive's score.
LOW, HIGH = 30, 90

_VECTOR = "vec_id long, label int, vector array<double>"
NONE = -(1 << 62)  # below every score


class Node:
    """Split points and what lies at each: another node or the number of a leaf."""

    def __init__(self, points: np.ndarray, children: list):
        self.points, self.children = points, children
        shape = (len(points), len(points))
        #: Least and greatest distance of each split point (row) to the vectors of each child (column).
        self.near, self.far = np.full(shape, np.inf), np.full(shape, -np.inf)
        #: Least and greatest squared length of each child's vectors.
        self.short, self.long = np.full(len(points), np.inf), np.full(len(points), -np.inf)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def build_tree(sample: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE) -> tuple[Node | int, int]:
    """A tree of split points that are far from each other, and its number of leaves."""
    leaves = 0

    def grow(rows: np.ndarray) -> Node | int:
        nonlocal leaves
        points = rows[:1]
        if len(rows) > leaf_sample:
            away = distances(rows, points)[:, 0]
            while len(points) < branches and away.max() > 0:
                points = np.concatenate([points, rows[[away.argmax()]]])
                away = np.minimum(away, distances(rows, points[-1:])[:, 0])
        if len(points) < 2:
            leaves += 1
            return leaves - 1
        nearest = distances(rows, points).argmin(axis=1)
        return Node(points, [grow(rows[nearest == i]) for i in range(len(points))])
    return grow(sample), leaves


def paths(tree: Node | int, vectors: np.ndarray, visit: Callable[[Node, np.ndarray, np.ndarray, np.ndarray], None] | None = None) -> np.ndarray:
    """The leaf of every vector. ``visit`` gets each node with the vectors there, their distances and their child."""
    leaf = np.zeros(len(vectors), np.int64)

    def descend(node: Node | int, rows: np.ndarray) -> None:
        if isinstance(node, int):
            leaf[rows] = node
        elif len(rows):
            away = distances(vectors[rows], node.points)
            child = away.argmin(axis=1)
            if visit:
                visit(node, rows, away, child)
            for i, below in enumerate(node.children):
                descend(below, rows[child == i])
    descend(tree, np.arange(len(vectors)))
    return leaf


def nodes(tree: Node | int) -> list[Node]:
    """All nodes, parents first."""
    return [] if isinstance(tree, int) else [tree, *(n for child in tree.children for n in nodes(child))]


def reachable(tree: Node | int, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, leaves: int) -> np.ndarray:
    """Which leaves (columns) may hold a vector that scores from ``low`` to ``high`` with an anchor (row)."""
    found = np.zeros((len(anchors), leaves), bool)
    squares = (anchors * anchors).sum(axis=1)

    def descend(node: Node | int, rows: np.ndarray) -> None:
        if isinstance(node, int):
            found[rows, node] = True
            return
        away = distances(anchors[rows], node.points)
        for i, below in enumerate(node.children):
            if node.long[i] < 0:  # no vector there
                continue
            # the ring of distances that these scores stand for, a little wider than rounding can move it
            inner = np.sqrt(np.maximum(squares[rows] + node.short[i] - 2 * high[rows], 0)) - 1e-3
            outer = np.sqrt(np.maximum(squares[rows] + node.long[i] - 2 * low[rows], 0)) + 1e-3
            least = np.maximum(away - node.far[:, i], node.near[:, i] - away).max(axis=1)
            most = (away + node.far[:, i]).min(axis=1)
            descend(below, rows[(least <= outer) & (most >= inner) & (low[rows] <= high[rows])])
    descend(tree, np.arange(len(anchors)))
    return found


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """An Arrow column of number lists as rows; shorter ones end with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy()
    if size and (lengths == size).all():
        return flat.reshape(-1, size)
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = flat
    return out


def lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, with components as whole numbers of 256ths."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
                    F.transform(parts, lambda x: F.floor(x * 256).cast("double")).alias("vector")))


class VectorIndex:
    """All ``vectors`` (``vec_id, label, vector``) by leaf, and the tree that leads there."""

    def __init__(self, vectors: DataFrame, sample: int = SAMPLE, leaf_vectors: int = LEAF_VECTORS):
        self.size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
        rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
        self.labels = np.array([row["label"] for row in rows], np.int64)
        self.ids = np.array([row["vec_id"] for row in rows], np.int64)
        self.sample = np.zeros((len(rows), self.size))
        for at, row in enumerate(rows):
            self.sample[at, :len(row["vector"])] = row["vector"]
        self.tree, leaves = build_tree(self.sample) if rows else (0, 1)
        self.vectors = stored(self._with_leaves(vectors), "indexed-vectors")
        counts = {row["leaf"]: row["count"] for row in self.vectors.groupBy("leaf").count().collect()}
        #: The number of parts that each leaf is dealt into.
        self.parts = np.array([-(-counts.get(leaf, 0) // leaf_vectors) for leaf in range(leaves)])
        self._measure()

    def _with_leaves(self, vectors: DataFrame) -> DataFrame:
        tree, size = self.tree, self.size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = matrix(batch["vector"], size)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], lists(rows), pa.array(paths(tree, rows))],
                                                 ["vec_id", "label", "vector", "leaf"])
        return vectors.mapInArrow(run, f"{_VECTOR}, leaf long")

    def _measure(self) -> None:
        """Fill in the ranges of the tree from all vectors: a few numbers per node and task."""
        tree, size = self.tree, self.size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = nodes(tree)
            number = {id(node): at for at, node in enumerate(known)}

            for batch in batches:
                rows = matrix(batch["vector"], size)
                squares = (rows * rows).sum(axis=1)

                def visit(node: Node, at: np.ndarray, away: np.ndarray, child: np.ndarray) -> None:
                    for i in np.unique(child):
                        here = child == i
                        node.near[:, i] = np.minimum(node.near[:, i], away[here].min(axis=0))
                        node.far[:, i] = np.maximum(node.far[:, i], away[here].max(axis=0))
                        node.short[i] = min(node.short[i], squares[at[here]].min())
                        node.long[i] = max(node.long[i], squares[at[here]].max())
                paths(tree, rows, visit)
            out = [(number[id(node)], i, node.near[:, i].tolist(), node.far[:, i].tolist(), node.short[i], node.long[i])
                   for node in known for i in range(len(node.points)) if node.long[i] >= 0]
            yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(
                zip(*out) if out else [()] * 6,
                [pa.int32(), pa.int32(), pa.list_(pa.float64()), pa.list_(pa.float64()), pa.float64(), pa.float64()])],
                ["node", "child", "near", "far", "short", "long"])

        found = self.vectors.mapInArrow(run, "node int, child int, near array<double>, far array<double>, short double, long double")
        ranges = found.select("node", "child", "short", "long", F.posexplode(F.arrays_zip("near", "far")).alias("point", "d")).groupBy(
            "node", "child", "point").agg(F.min("d.near").alias("near"), F.max("d.far").alias("far"),
                                          F.min("short").alias("short"), F.max("long").alias("long"))
        known = nodes(self.tree)
        for r in ranges.collect():
            node = known[r["node"]]
            node.near[r["point"], r["child"]], node.far[r["point"], r["child"]] = r["near"], r["far"]
            node.short[r["child"]], node.long[r["child"]] = r["short"], r["long"]

    def search(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """For each anchor and each of its ``windows``, the ``count`` best scores inside it.

        ``anchors`` has ``vec_id, label, vector`` and ``windows``, an array of ``key, low,
        high``. Only other vectors of the same label, or only those of another, are
        found: ``anchor_id, key, vec_id, score, rank``. Equal scores are ranked by ``vec_id``.
        """
        visits = stored(self._visits(anchors, same_label, count), "visits")
        parts = anchors.sparkSession.createDataFrame(list(enumerate(np.maximum(self.parts, 1).tolist())), "leaf long, parts long")
        rows = self.vectors.join(F.broadcast(parts), "leaf").select(  # a row for each leaf: fewer than SAMPLE
            "leaf", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), F.lit(False).alias("asks"), "vec_id", "label", "vector",
            F.lit(None).cast(visits.schema["windows"].dataType).alias("windows"))
        both = rows.unionAll(visits.select(rows.columns))
        both = both.repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks", "vec_id")
        found = both.mapInArrow(_comparer(self.size, same_label, count), "anchor_id long, key long, vec_id long, score long")
        best = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    def _visits(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """One row for each part of a leaf that an anchor has to look at, with narrowed windows."""
        index = {k: v for k, v in vars(self).items() if k != "vectors"}
        windows = anchors.schema["windows"].dataType

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            leaves = len(index["parts"])
            part_leaf = np.repeat(np.arange(leaves), index["parts"])
            part = np.arange(len(part_leaf)) - np.repeat(np.cumsum(index["parts"]) - index["parts"], index["parts"])
            for whole in batches:
                for at in range(0, whole.num_rows, ANCHORS):
                    batch = whole.slice(at, ANCHORS)
                    rows = matrix(batch["vector"], index["size"])
                    scores = rows @ index["sample"].T
                    usable = (batch["label"].to_numpy()[:, None] == index["labels"]) == same_label
                    usable &= batch["vec_id"].to_numpy()[:, None] != index["ids"]
                    asked = batch["windows"].to_pylist()
                    wanted = np.zeros((len(rows), leaves), bool)
                    for turn in range(max(map(len, asked), default=0)):
                        having = np.array([i for i, ws in enumerate(asked) if len(ws) > turn])
                        low, high = (np.array([asked[i][turn][side] for i in having], np.float64) for side in ("low", "high"))
                        inside = np.where(usable[having] & (scores[having] <= high[:, None]), scores[having], -np.inf)
                        if inside.shape[1] >= count:  # so many vectors of the sample score at least this
                            low = np.maximum(low, np.partition(inside, -count, axis=1)[:, -count])
                        for i, least in zip(having.tolist(), low.tolist()):
                            asked[i][turn]["low"] = int(least)
                        wanted[having] |= reachable(index["tree"], rows[having], low, high, leaves)
                    anchor, place = np.nonzero(wanted[:, part_leaf])
                    for start in range(0, len(anchor), 4096):
                        a, p = anchor[start:start + 4096], place[start:start + 4096]
                        taken = pa.array(a)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(part_leaf[p]), pa.array(part[p]), pa.array(np.ones(len(a), bool)), batch["vec_id"].take(taken),
                             batch["label"].take(taken), lists(rows).take(taken),
                             pa.array(asked, pa.list_(pa.struct([(n, pa.int64()) for n in ("key", "low", "high")]))).take(taken)],
                            ["leaf", "part", "asks", "vec_id", "label", "vector", "windows"])
        return anchors.select("vec_id", "label", "vector", "windows").mapInArrow(
            run, f"leaf long, part long, asks boolean, {_VECTOR}, windows {windows.simpleString()}")


def _comparer(size: int, same_label: bool, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the anchors in each part of a leaf with its vectors, which come before them."""
    def best(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores = matrix(anchors["vector"], size) @ vectors.T
        anchor_ids, asked = anchors["vec_id"].to_numpy(), anchors["windows"].to_pylist()
        usable = ((anchors["label"].to_numpy()[:, None] == labels) == same_label) & (anchor_ids[:, None] != ids)
        for turn in range(max(map(len, asked), default=0)):
            low, high, key = (np.array([ws[turn][name] if len(ws) > turn else other for ws in asked], np.int64)
                              for name, other in (("low", 0), ("high", NONE), ("key", 0)))
            a, v = np.nonzero(usable & (scores >= low[:, None]) & (scores <= high[:, None]))
            if len(a):
                order = np.lexsort((ids[v], -scores[a, v], a))
                a, v = a[order], v[order]
                kept = np.arange(len(a)) - np.searchsorted(a, a) < count
                a, v = a[kept], v[kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor_ids[a]), pa.array(key[a]), pa.array(ids[v]), pa.array(scores[a, v].astype(np.int64))],
                    ["anchor_id", "key", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, known, joined = None, [], None
        for whole in batches:
            places = zip(whole["leaf"].to_pylist(), whole["part"].to_pylist(), whole["asks"].to_pylist())
            at = 0
            for (leaf, part, asks), rows in groupby(places):
                batch = whole.slice(at, length := sum(1 for _ in rows))
                at += length
                if (leaf, part) != here:
                    here, known, joined = (leaf, part), [], None
                if not asks:
                    known.append((batch["vec_id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"], size)))
                elif known:
                    joined = joined or [np.concatenate(column) for column in zip(*known)]
                    for start in range(0, length, ANCHORS):
                        yield from best(*joined, batch.slice(start, ANCHORS))
    return run


def mine(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         low: int = LOW, high: int = HIGH, **index_options: int) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id, label, vector``) that fulfil ``anchors``.

    For an anchor, each of its best ``positives`` of the same label gives a window from
    ``low`` to ``high`` hundredths of its score. The result lists the best ``negatives``
    of other labels inside: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Scores are inner products, exact up to 2**53; equal ones are
    ranked by ``vec_id``. Fewer rows are listed where fewer exist, and none for an empty table.
    Missing components at the end of a vector are zeros. ``vec_id`` must not repeat.
    """
    index = VectorIndex(vectors, **index_options)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(NONE).alias("low"), F.lit(-NONE).alias("high")))
    asking = index.vectors.where(anchors).select("vec_id", "label", "vector")
    found = stored(index.search(asking.withColumn("windows", everything), True, positives), "positives")
    least = F.ceil(F.col("score") * low / F.lit(100).cast("decimal(3,0)"))
    most = F.floor(F.col("score") * high / F.lit(100).cast("decimal(3,0)"))
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col("vec_id").alias("key"), least.cast("long").alias("low"), most.cast("long").alias("high")))).alias("windows"))
    others = index.search(asking.join(windows, "vec_id"), False, negatives)
    scores = found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return others.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score")).join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
