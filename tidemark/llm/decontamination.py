"""Finds benchmark passages in training documents with an FM-index per shard.

Documents and benchmark items are read as words. A phrase is any run of 13
consecutive words of an item (the whole item when it is shorter). Each task cuts
its documents into shards of a bounded number of words, indexes a shard once and
searches all phrases in it together, so nothing is shuffled and a common
document source or passage only adds rows to the tasks that read it.

Before a shard is indexed, words that no phrase contains end a run, and runs
shorter than the shortest phrase are left out: no phrase can occur across or
inside them, so the index holds only text that may match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table, utf8, with_ids

PHRASE_WORDS = 13
SHARD_WORDS = 2_000_000
BLOCK_WORDS = 2_000_000

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_SPAN = "array<struct<first_word:int,end_word:int,start:int,end:int>>"
_RESULT = f"doc_id long, n_words long, n_hit long, items array<string>, spans {_SPAN}"


def words(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


class PhraseBlock:
    """A bounded set of phrases as rows of word numbers, with the item of each row."""

    def __init__(self, items: list[tuple[str | None, bytes]], phrase_words: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        rows: dict[int, list[np.ndarray]] = {}
        owners: dict[int, list[np.ndarray]] = {}
        for owner, (_, text) in enumerate(items):
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                            for w in words(text)], np.int32)
            if len(ids):
                length = min(phrase_words, len(ids))
                found = np.lib.stride_tricks.sliding_window_view(ids, length)
                rows.setdefault(length, []).append(found)
                owners.setdefault(length, []).append(np.full(len(found), owner))
        self.phrases = [(n, np.concatenate(rows[n]), np.concatenate(owners[n])) for n in sorted(rows)]


def phrase_blocks(benchmark: DataFrame, phrase_words: int, block_words: int) -> Iterator[PhraseBlock]:
    """The benchmark in blocks of at most ``block_words`` words (or one item)."""
    held: list[tuple[str | None, bytes]] = []
    size = 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    for item, text in rows.toLocalIterator():
        text = text.encode()
        count = len(words(text))
        if held and size + count > block_words:
            yield PhraseBlock(held, phrase_words)
            held, size = [], 0
        held.append((item, text))
        size += count
    yield PhraseBlock(held, phrase_words)


class FMIndex:
    """Full-text index over word numbers >= 1, where 0 ends a run.

    Suffixes are ordered by prefix doubling; every 0 counts as a symbol of its
    own, so no order depends on what follows a run. The last column is kept as a
    wavelet matrix: one bit per level and symbol with running counts of ones.
    """

    SAMPLE = 16

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        ends = np.flatnonzero(symbols == 0)
        rank = symbols.astype(np.int64) + len(ends)
        rank[ends] = np.arange(len(ends))
        step = 1
        while True:
            order = np.argsort(rank, kind="stable")
            fresh = np.empty(n, np.int64)
            fresh[order] = np.cumsum(np.r_[0, np.diff(rank[order]) != 0])
            if n == 0 or fresh[order[-1]] == n - 1:
                break
            follow = np.zeros(n, np.int64)
            follow[:-step or n] = fresh[step:] + 1
            rank = fresh * (n + 1) + follow
            step *= 2
        last = symbols[order - 1] if n else symbols
        self.starts = np.r_[0, np.cumsum(np.bincount(symbols, minlength=1))]
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros, column = [], [], last
        for level in reversed(range(self.bits)):
            bit = (column >> level) & 1
            self.ones.append(np.r_[0, np.cumsum(bit)].astype(np.int32))
            self.zeros.append(int(n - self.ones[-1][-1]))
            column = np.r_[column[bit == 0], column[bit == 1]]
        self.sampled = (order % self.SAMPLE == 0) | (last == 0)
        self.position = np.where(self.sampled, order, 0)
        self.size = n

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the last column above its row."""
        first = np.zeros_like(row)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            bit = (symbol >> level) & 1 == 1
            row = np.where(bit, zeros + ones[row], row - ones[row])
            first = np.where(bit, zeros + ones[first], first - ones[first])
        return row - first

    def previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one symbol earlier."""
        symbol, at = np.zeros(len(row), np.int64), row
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            bit = ones[at + 1] - ones[at]
            symbol |= bit.astype(np.int64) << level
            at = np.where(bit == 1, zeros + ones[at], at - ones[at])
        return self.starts[symbol] + self.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search of equally long phrases: (phrase, position) of every occurrence."""
        known = phrases.max(axis=1) < len(self.starts) - 1
        which = np.flatnonzero(known)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size, np.int64)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column].astype(np.int64)
            low = self.starts[symbol] + self.rank(symbol, low)
            high = self.starts[symbol] + self.rank(symbol, high)
            alive = high > low
            which, low, high = which[alive], low[alive], high[alive]
        counts = high - low
        rows = np.repeat(high - np.cumsum(counts), counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions, by walking back to the nearest sampled suffix."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_rows = np.flatnonzero(~self.sampled[rows])
        while len(open_rows):
            rows[open_rows] = self.previous(rows[open_rows])
            steps[open_rows] += 1
            open_rows = open_rows[~self.sampled[rows[open_rows]]]
        return self.position[rows] + steps


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.r_[False, mask, False].astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def occurrences(ids: np.ndarray, block: SimpleNamespace) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, start in ``ids``, item) of every phrase found; ``ids`` ends with 0."""
    if not block.phrases:
        return
    starts, ends = _runs(ids > 0)
    long_enough = ends - starts >= block.phrases[0][0]
    edges = np.zeros(len(ids) + 1, np.int8)
    edges[starts[long_enough]] += 1
    edges[ends[long_enough] + 1] -= 1  # the 0 after a run belongs to it
    origin = np.flatnonzero(np.cumsum(edges[:-1]))
    if len(origin):
        index = FMIndex(ids[origin])
        for length, phrases, owners in block.phrases:
            which, position = index.search(phrases)
            yield length, origin[position], owners[which]


def _scan(shard: list[tuple], block: SimpleNamespace, carry: bool) -> pa.RecordBatch:
    """Search one shard of (doc_id, text, word numbers, items, spans) rows."""
    lengths = np.array([len(row[2]) for row in shard])
    first = np.r_[0, np.cumsum(lengths)]  # every document's numbers end with a 0
    covered = np.zeros(first[-1] + 1, np.int32)
    ids = np.concatenate([row[2] for row in shard])
    pairs = []
    for length, start, item in occurrences(ids, block):
        covered += np.bincount(start, minlength=len(covered)) - np.bincount(start + length, minlength=len(covered))
        pairs.append(np.unique(np.stack([np.searchsorted(first, start, "right") - 1, item]), axis=1))
    for at, row in enumerate(shard):
        for span in row[4]:
            covered[first[at] + span["first_word"]] += 1
            covered[first[at] + span["end_word"]] -= 1
    found: dict[int, set] = {}
    for at, item in np.concatenate(pairs, axis=1).T.tolist() if pairs else []:
        found.setdefault(at, set()).add(block.items[item])
    starts, ends = _runs(np.cumsum(covered) > 0)
    owner = np.searchsorted(first, starts, "right") - 1
    spans: dict[int, list] = {}
    for at, a, b in zip(owner.tolist(), (starts - first[owner]).tolist(), (ends - first[owner]).tolist()):
        spans.setdefault(at, []).append((a, b))
    out = {"doc_id": [], "n_words": [], "n_hit": [], "items": [], "spans": []}
    for at, (doc, text, numbers, items, _) in enumerate(shard):
        hits = []
        if at in spans:
            places = [m.span() for m in _WORD.finditer(text.decode())]
            hits = [{"first_word": a, "end_word": b, "start": places[a][0], "end": places[b - 1][1]}
                    for a, b in spans[at]]
        out["doc_id"].append(doc)
        out["n_words"].append(len(numbers) - 1)
        out["n_hit"].append(sum(s["end_word"] - s["first_word"] for s in hits))
        out["items"].append(sorted({*items, *found.get(at, ())} - {None}))
        out["spans"].append(hits)
    kind = pa.struct([(n, pa.int32()) for n in ("first_word", "end_word", "start", "end")])
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(kind)]
    arrays = [pa.array(v, t) for v, t in zip(out.values(), kinds)]
    if carry:
        return pa.RecordBatch.from_arrays([*arrays, pa.array([row[1] for row in shard]).cast(pa.string())],
                                          [*out, "text"])
    return pa.RecordBatch.from_arrays(arrays, list(out))


def find_passages(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS,
                  shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where each document repeats the benchmark.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a phrase), ``items`` (sorted ids of the items that
    occur) and ``spans`` (merged stretches to remove, as word numbers and as
    character offsets, ends exclusive).

    A null or empty text has no words and no hits; a null or empty item matches
    nothing; an item without an id counts for the hits but is not listed.
    Repeated rows are judged one by one; other columns are ignored. A benchmark
    of more than ``block_words`` words is searched block by block, and each pass
    is stored before the next.
    """
    spark = docs.sparkSession
    blocks = phrase_blocks(benchmark, phrase_words, block_words)
    state = docs.select("doc_id", "text")
    block = next(blocks)
    while block:
        following = next(blocks, None)
        shared = spark.sparkContext.broadcast(vars(block))
        state = state.mapInArrow(_scanner(shared, following is not None, shard_words),
                                 _RESULT + (", text string" if following else ""))
        if following:
            state = stored(state, "decontamination")
        block = following
    return state


def _scanner(shared, carry: bool, shard_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = SimpleNamespace(**shared.value)
        number = block.vocabulary.get
        shard, size = [], 0
        for batch in batches:
            again = "items" in batch.schema.names
            past = zip(batch["items"].to_pylist(), batch["spans"].to_pylist()) if again else repeat(((), ()))
            for doc, text, (items, spans) in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), past):
                found = words(text)
                ids = np.zeros(len(found) + 1, np.int32)
                ids[:-1] = np.fromiter(map(number, found, repeat(0)), np.int32, len(found))
                shard.append((doc, text, ids, items, spans))
                size += len(ids)
                if size >= shard_words:
                    yield _scan(shard, block, carry)
                    shard, size = [], 0
        if shard:
            yield _scan(shard, block, carry)
    return run


def is_contaminated() -> F.Column:
    """At least one word in twenty, and at least one, lies in a benchmark phrase."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, the words that repeat the benchmark, the items found."""
    found = find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    return with_ids(docs, find_passages(docs, benchmark).where(is_contaminated()), "left_anti")
