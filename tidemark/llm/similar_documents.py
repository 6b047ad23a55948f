"""Groups documents whose sets of word n-grams have a high Jaccard similarity.

The overlaps of all pairs are the product of the document-by-n-gram incidence
matrix with its transpose. Size bounds keep almost all of it from being computed:

* Equal sets are one row of the matrix, whatever the number of copies.
* With n-grams in one fixed order, rare ones first, two similar sets share an
  n-gram near the front of both. Only these leading columns are multiplied to
  find candidates, and a pair is kept only if enough n-grams follow the shared one.
* Candidates are first taken between each column's first document and the others.
  Pairs inside a component that this already links cannot change the result;
  only pairs across components are multiplied next.
* Every set has a small map of parities: one bit per group of n-grams, set if the
  group holds an odd number of them. Where two maps differ, the sets differ in at
  least one n-gram, so a pair whose maps differ too often is discarded.
* The overlap of the pairs left is added up over blocks of columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table, utf8, with_ids
from tidemark.llm.components import connected_components

#: n-grams that a task counts at a time to learn which are frequent.
COUNTED_GRAMS = 4_000_000
#: How many frequent n-grams are moved to the end of the order. Affects the work, not the result.
FREQUENT_GRAMS = 100_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def gram_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the different n-grams of lower-cased words; a shorter text is one n-gram."""
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        grams = grams * _FACTOR + hashes[i:i + len(grams)]
    grams ^= grams >> np.uint64(32)
    grams *= _FACTOR
    grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def parities(grams: np.ndarray) -> bytes:
    """One bit per group of n-grams, set if their number is odd; about as many bits as half the n-grams or more."""
    bits = max(64, 1 << (len(grams) // 2).bit_length())
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """A lower bound of the number of n-grams that only one of two sets has, by their :func:`parities`."""
    x, y = sorted((x, y), key=len)
    long, size = int.from_bytes(y, "little"), 8 * len(y)
    while size > 8 * len(x):  # groups of a smaller map are unions of this one's
        size //= 2
        long = long >> size ^ long & (1 << size) - 1
    return (int.from_bytes(x, "little") ^ long).bit_count()


def _each(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
            yield doc, gram_set(text, size)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """A row per document with its set's size, 128-bit hash and parities, and rows of locally frequent n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        docs: list[tuple] = []
        maps: list[bytes] = []

        def flush() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.uint64),) * 2
            often = counts > 2
            grams, counts = grams[often].view(np.int64), counts[often].astype(np.int64)
            none = [None] * len(grams)
            columns = [list(c) + none for c in zip(*docs)] if docs else [none] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (*columns, [None] * len(docs) + grams.tolist(),
                                                   [None] * len(docs) + counts.tolist())]
                + [pa.array(maps + none, pa.binary())], ["doc_id", "n", "h1", "h2", "gram", "times", "parities"])

        total = 0
        for doc, grams in _each(batches, size):
            sums = [int(x.sum(dtype=np.uint64).view(np.int64)) for x in (grams, grams * (grams >> np.uint64(7)))]
            docs.append((doc, len(grams), *sums))
            maps.append(parities(grams))
            held.append(grams)
            total += len(grams)
            if total > COUNTED_GRAMS:
                yield flush()
                held, docs, maps, total = [], [], [], 0
        yield flush()
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, h1 long, h2 long, gram long, times long, parities binary")


def _leading(docs: DataFrame, size: int, percent: int, frequent: list[int]) -> DataFrame:
    """``gram, h1, n, at`` of the n-grams that a similar set must share one of."""
    order = np.array(frequent, np.int64).view(np.uint64)  # most frequent first
    by_value = np.argsort(order)
    shared = docs.sparkSession.sparkContext.broadcast((order[by_value], len(order) - by_value))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for doc, grams in _each(batches, size):
            n = len(grams)
            if n == 0 or doc is None:
                continue
            last = np.zeros(n, np.int64)
            if len(known):
                found = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                last = np.where(known[found] == grams, rank[found], 0)
            count = n - (percent * n + 99) // 100 + 1
            chosen = grams[np.argsort(last, kind="stable")[:count]].view(np.int64)
            h1 = grams.sum(dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(chosen), pa.array(np.full(count, h1)),
                                              pa.array(np.full(count, n)), pa.array(np.arange(count))],
                                             ["gram", "h1", "n", "at"])
    return docs.select("doc_id", "text").mapInArrow(_merged(run), "gram long, h1 long, n long, at long")


def _merged(run, rows: int = 50_000):
    """``run`` with its small batches put together."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in run(batches):
            held.append(batch)
            size += batch.num_rows
            if size >= rows:
                yield pa.concat_batches(held)
                held, size = [], 0
        if held:
            yield pa.concat_batches(held)
    return merged


def _similar(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (n + m - overlap)


def _possible(x: str, y: str, percent: int) -> Column:
    """Whether two sets can be similar if this is the first n-gram they share."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    return _similar(F.least(n - F.col(f"{x}.at"), m - F.col(f"{y}.at")), n, m, percent)


def _pair(x: str, y: str) -> list[Column]:
    a, b = F.col(f"{x}.doc"), F.col(f"{y}.doc")
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _close_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that their parities do not rule out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, x, y = (batch[c].to_pylist() for c in ("both", "x", "y"))
            near = [(100 + percent) * least_difference(*maps) <= (100 - percent) * size for size, *maps in zip(n, x, y)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    pairs = stored(pairs, "candidates")
    maps = with_ids(sets.select("doc_id", "n", "parities"), pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    maps = stored(maps.dropDuplicates(["doc_id"]), "parities")
    left = maps.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("parities").alias("x"))
    right = maps.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("parities").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("both"), "x", "y")
    return both.mapInArrow(run, "a long, b long")


def _links(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that are similar, by overlaps added up over eight blocks of columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc, grams in _each(batches, size):
            cuts = np.searchsorted(grams, np.arange(1, 8, dtype=np.uint64) << np.uint64(61))
            blocks = [part.view(np.int64) for part in np.split(grams, cuts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc] * 8, pa.int64()), pa.array([len(grams)] * 8, pa.int64()), pa.array(range(8), pa.int32()),
                 pa.array(blocks, pa.list_(pa.int64()))], ["doc", "n", "block", "grams"])

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    rows = stored(with_ids(docs.select("doc_id", "text"), wanted)
                  .mapInArrow(_merged(run, 2000), "doc long, n long, block int, grams array<long>")
                  .dropDuplicates(["doc", "block"]), "gram-blocks")
    left = rows.select(F.col("doc").alias("a"), F.col("n").alias("n_a"), "block", F.col("grams").alias("grams_a"))
    right = rows.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), "block", F.col("grams").alias("grams_b"))
    product = (pairs.join(left, "a").join(right, ["b", "block"])
               .groupBy("a", "b", "n_a", "n_b").agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("overlap")))
    return product.where(_similar(F.col("overlap"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def similarity_groups(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every input row.

    Two documents link when their sets of ``size``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    ``doc_id`` reachable by links. A text with fewer words is one n-gram; a null
    text or one without words has an empty set and is linked with nothing.
    Documents with equal sets are linked. A row without an id takes the component
    of its equals but links nothing. Rows with the same ``doc_id`` should be
    copies. Other columns are ignored.
    """
    read = stored(_sets(docs, size), "gram-sets")
    sets = read.where("n is not null")
    frequent = (read.where("gram is not null").groupBy("gram").agg(F.sum("times").alias("times"))
                .orderBy(F.desc("times"), "gram").limit(FREQUENT_GRAMS).collect())
    classes = sets.where("n > 0").groupBy("h1", "h2", "n").agg(F.min("doc_id").alias("doc"))

    leading = stored(_leading(docs, size, percent, [r["gram"] for r in frequent]), "leading-grams")
    shared = leading.groupBy("gram").agg(F.min("h1").alias("x"), F.max("h1").alias("y")).where("x != y").select("gram")
    shared = stored(shared, "shared-grams")  # a join of its own can split a common n-gram; so below
    columns = stored(leading.join(shared, "gram", "left_semi").distinct()
                     .join(classes.select("h1", "n", "doc"), ["h1", "n"]).select("gram", "doc", "n", "at"), "columns")

    # with one fixed partner per column, a pair may meet only after its first shared n-gram: just the sizes count
    first = columns.groupBy("gram").agg(F.min(F.struct("doc", "n")).alias("f")).select("gram", "f.*")
    close = _similar(F.least("x.n", "y.n"), F.col("x.n"), F.col("y.n"), percent)
    pairs = (columns.alias("x").join(stored(first, "first").alias("y"), "gram").where("x.doc != y.doc").where(close)
             .select(*_pair("x", "y")).distinct())
    pairs = stored(_close_pairs(pairs, sets, percent), "pairs")
    links = stored(_links(docs, pairs, size, percent), "similar")

    known = connected_components(links)
    columns = columns.join(known, F.col("doc") == F.col("node"), "left").select(
        "gram", "doc", "n", "at", F.coalesce("component", "doc").alias("component"))
    columns = stored(columns, "columns")
    groups = (columns.groupBy("gram").agg(F.min("component").alias("main"), F.max("component").alias("other"))
              .where("main != other").select("gram", "main"))
    others = columns.join(stored(groups, "groups"), "gram").where("component != main").drop("main")
    across = (others.alias("x").join(columns.alias("y"), "gram").where("x.component != y.component")
              .where(_possible("x", "y", percent)).select(*_pair("x", "y")).distinct().join(pairs, ["a", "b"], "left_anti"))
    more = _links(docs, stored(_close_pairs(across, sets, percent), "pairs"), size, percent)

    grouped = connected_components(links.unionByName(more)).withColumnRenamed("node", "doc")
    named = classes.join(grouped, "doc", "left").select(
        "h1", "h2", "n", F.coalesce("component", "doc").alias("component_id"))
    return sets.join(named, ["h1", "h2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its n-gram set and its group of similar documents."""
    return similarity_groups(table(spark, root, "documents"))
