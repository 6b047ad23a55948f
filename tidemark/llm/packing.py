"""Packs token sequences of different lengths into as few training sequences as possible.

Every task packs the pieces it reads by best fit, longest first. Nearly full
sequences are done. The others take part in further rounds as items of their own:
dealt anew over fewer tasks, which merge them by best fit again, until a single
task has seen all that is left or a round hardly merges any. Only lengths are moved
in these rounds; token lists stay where they were written, except those of
sequences that were merged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table
from tidemark.llm.tokenizer import RANK_FILE, SPLIT, read_ranks

SEQUENCE_TOKENS = 2048
#: The mark after every document.
END = 0
#: A sequence is done when at most one in so many of its places is free.
NEARLY_FULL = 256
#: Tokens that a task packs at a time, and sequences that a task merges at a time. They bound its memory.
TASK_TOKENS = 8_000_000
TASK_SEQUENCES = 50_000
#: Merging ends with a round that merges less than this share of the sequences.
LEAST_MERGED = 0.01

_PLACED = "doc_id long, piece int, start long, tokens array<int>, bin long, offset long, room int"


def tokenized(docs: DataFrame, ranks: dict[bytes, int], end: int = END) -> DataFrame:
    """``doc_id`` and ``tokens`` of every row, with ``end`` after them.

    A null or empty text has only the end mark. Texts that look like special tokens
    are ordinary text. Repeated rows are encoded one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={}).encode_ordinary
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [np.array([*encode(text or ""), end], np.int32) for text in part["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))],
                    ["doc_id", "tokens"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens array<int>")


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places items of the given sizes, largest first, each where the least room stays.

    Returns every item's bin and offset, and the room left in every bin.
    """
    bins, offsets, left = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = length, len(left)
            left.append(0)
        bins[item], offsets[item], left[chosen] = chosen, length - room, room - size
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(left, np.int64)


def _new_ids() -> Iterator[int]:
    """First numbers for sets of bins, different in every task."""
    return iter(range(TaskContext.get().partitionId() << 40, 1 << 63, 1 << 24))


def _pack_locally(items: DataFrame, length: int) -> DataFrame:
    """The pieces of ``items``, with the bins that each task puts them into."""
    def packed(docs: list, lists: list[np.ndarray], first_id: int) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(tokens) for tokens in lists])
        pieces = -(-sizes // length)
        doc = np.repeat(np.arange(len(lists)), pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        head = (sizes - (pieces - 1) * length)[doc]  # a cut document's first piece is what the full ones leave over
        start = np.where(piece == 0, 0, head + (piece - 1) * length)
        size = np.where(piece == 0, head, length)
        bins, offsets, room = best_fit(size, length)
        ids, tokens = pa.array(docs, pa.int64()), np.concatenate(lists)
        ends = np.append(np.cumsum(size) - size, len(tokens))
        for a in range(0, len(doc), 2000):
            b = min(a + 2000, len(doc))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(doc[a:b])), pa.array(piece[a:b].astype(np.int32)), pa.array(start[a:b]),
                 pa.ListArray.from_arrays(pa.array((ends[a:b + 1] - ends[a]).astype(np.int32)), pa.array(tokens[ends[a]:ends[b]])),
                 pa.array(first_id + bins[a:b]), pa.array(offsets[a:b]), pa.array(room[bins[a:b]].astype(np.int32))],
                ["doc_id", "piece", "start", "tokens", "bin", "offset", "room"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_ids = _new_ids()
        docs, lists, held = [], [], 0
        for batch in batches:
            for doc, tokens in zip(batch["doc_id"].to_pylist(), batch["tokens"]):
                if tokens.is_valid and len(tokens):
                    docs.append(doc)
                    lists.append(tokens.values.to_numpy().copy())
                    held += len(lists[-1])
                    if held >= TASK_TOKENS:
                        yield from packed(docs, lists, next(first_ids))
                        docs, lists, held = [], [], 0
        if docs:
            yield from packed(docs, lists, next(first_ids))
    return items.select("doc_id", "tokens").mapInArrow(run, _PLACED)


def _merge(bins: DataFrame, length: int) -> DataFrame:
    """Where each task puts the bins it has: ``bin``, the bin ``into`` which it goes, at ``shift``, and the ``room`` left there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            ids, room = (np.concatenate([batch[c].to_numpy() for batch in batches]) for c in ("bin", "room"))
            into, shift, left = best_fit(length - room.astype(np.int64), length)
            first = np.zeros(len(left), np.int64)
            first[into[shift == 0]] = ids[shift == 0]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(first[into]), pa.array(shift),
                                              pa.array(left[into].astype(np.int32))], ["bin", "into", "shift", "room"])
    return bins.mapInArrow(run, "bin long, into long, shift long, room int")


def _merged(bins: DataFrame, length: int, task_sequences: int) -> DataFrame | None:
    """The last place of all ``bins`` (``bin, room``) after as many rounds as help: ``bin, into, shift``."""
    moved, count, turn = None, bins.count(), 0
    while count > 1:
        tasks = -(-count // task_sequences)
        found = stored(_merge(bins.repartition(tasks, F.xxhash64("bin", F.lit(turn))), length), "merged-sequences")
        if moved is None:
            moved = found.drop("room")
        else:  # bins that were done before this round stay where they are
            later = found.select(F.col("bin").alias("into"), F.col("into").alias("_last"), F.col("shift").alias("_shift"))
            moved = moved.join(later, "into", "left").select(
                "bin", F.coalesce("_last", "into").alias("into"), (F.col("shift") + F.coalesce("_shift", F.lit(0))).alias("shift"))
        merged = found.where("shift > 0").count()
        if tasks == 1 or merged < LEAST_MERGED * count:
            break
        bins = found.where((F.col("shift") == 0) & (F.col("room") > length // NEARLY_FULL)).select(F.col("into").alias("bin"), "room")
        count, turn = bins.count(), turn + 1
    return moved


def pack(items: DataFrame, length: int = SEQUENCE_TOKENS, task_sequences: int = TASK_SEQUENCES) -> DataFrame:
    """Every piece of ``items`` (``doc_id, tokens``) with its place: ``doc_id, piece, start, tokens, sequence_id, offset``.

    Lists longer than ``length`` are cut into pieces of that length, the first of
    which takes what is left over; others stay whole. ``start`` counts the tokens before
    the piece. The pieces of a sequence follow each other without a gap. A null or
    empty list has no piece; repeated rows and rows without an id are packed one by one.
    """
    placed = stored(_pack_locally(items, length), "packed")
    done = F.col("room") <= length // NEARLY_FULL
    bins = placed.where(~done & (F.col("offset") == 0)).select("bin", "room")
    moved = _merged(bins, length, task_sequences)
    columns = ["doc_id", "piece", "start", "tokens"]
    kept = placed.select(*columns, F.col("bin").alias("sequence_id"), "offset")
    if moved is None:
        return kept
    open_pieces = placed.where(~done).join(moved, "bin")
    return placed.where(done).select(*columns, F.col("bin").alias("sequence_id"), "offset").unionAll(
        open_pieces.select(*columns, F.col("into").alias("sequence_id"), (F.col("offset") + F.col("shift")).alias("offset")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [crc32(tokens.values.to_numpy().astype("<u4").tobytes()) for tokens in batch["tokens"]]
        sizes = pa.array([len(tokens) for tokens in batch["tokens"]], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["piece"], batch["start"], sizes, pa.array(sums, pa.int64()), batch["sequence_id"], batch["offset"]],
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document, with a digest of its tokens."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    placed = pack(tokenized(table(spark, root, "documents"), ranks))
    return placed.mapInArrow(_digests, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                       "sequence_id long, offset long")
