"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

A task collects the different words of its texts and merges all of them together.
Short words are the rows of a matrix, and each step merges the best pair of every
row. For long ones an inverted index leads from the rank of a merge to the places
where it applies, ranks are taken in order, and a merge changes only the entries of
its two neighbours. Texts are then written as the numbers of their words. Nothing is
shuffled, and a word that fills half the corpus is merged once per task.
"""

from __future__ import annotations

import base64
import gc
import os
import sys
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import table

#: Splits a text into words, each of which is encoded on its own.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Words that a task remembers before it starts afresh; this bounds its memory, not its results.
KNOWN_WORDS = 100_000
#: Words that are merged together: each of their bytes takes some 200 bytes until they are done.
WORDS_AT_A_TIME = 10_000
#: Words of up to so many bytes are merged as matrices of these widths, longer ones by the index.
WIDTHS = (8, 16, 32)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of ``base64 rank`` lines (a vocabulary: a fixed size)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes sets of words by merging neighbouring tokens in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.count = len(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)] + [-1])  # 256 stands between words
        self.pairs = np.array([[ranks.get(bytes([a, b]), -1) for b in range(256)] + [-1] for a in range(256)] + [[-1] * 257])
        # every pair of tokens that makes a token: each way to cut a token into two others
        self.merged = {ranks[token[:cut]] * self.count + ranks[token[cut:]]: rank for token, rank in ranks.items()
                       for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        keys, made = (np.fromiter(part, np.int64, len(self.merged)) for part in (self.merged.keys(), self.merged.values()))
        order = np.argsort(keys)
        self.keys, self.made = np.append(keys[order], -1), np.append(made[order], self.count)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The tokens of each word as 32-bit numbers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        group, found = np.searchsorted(WIDTHS, lengths), [b""] * len(words)
        for i in np.unique(group).tolist():
            places = np.flatnonzero(group == i)
            some = [words[place] for place in places.tolist()]
            tokens = self._encode_short(some, lengths[places], WIDTHS[i]) if i < len(WIDTHS) else self._encode_long(some)
            for place, part in zip(places.tolist(), tokens):
                found[place] = part
        return found

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or ``count`` if it makes none or is not a pair (-1)."""
        pairs = left * self.count + right
        at = np.searchsorted(self.keys[:-1], pairs)
        return np.where((self.keys[at] == pairs) & (left >= 0) & (right >= 0), self.made[at], self.count)

    def _encode_short(self, words: list[bytes], lengths: np.ndarray, width: int) -> list[bytes]:
        """One row for each word, filled up with -1. A step takes one token out of every row that is not done."""
        codes = np.full((len(words), width + 1), 256)
        codes[np.arange(width + 1) < lengths[:, None]] = np.frombuffer(b"".join(words), np.uint8)
        tokens, ranks = self.bytes[codes], np.full(codes.shape, self.count)
        ranks[:, :-1] = self.pairs[codes[:, :-1], codes[:, 1:]]
        ranks[ranks < 0] = self.count
        words_left, found = np.arange(len(words)), [b""] * len(words)
        while len(words_left):
            at = ranks.argmin(1)  # the first of the best pairs
            best = ranks[np.arange(len(at)), at]
            done = best == self.count
            if done.any():
                kept = tokens[done]
                ends = 4 * np.cumsum(np.count_nonzero(kept >= 0, axis=1))
                raw = kept[kept >= 0].astype(np.int32).tobytes()
                for word, start, end in zip(words_left[done].tolist(), [0, *ends.tolist()], ends.tolist()):
                    found[word] = raw[start:end]
                tokens, ranks, words_left, at, best = (part[~done] for part in (tokens, ranks, words_left, at, best))
            rows, stays = np.arange(len(at)), np.ones(tokens.shape, bool)
            stays[rows, at + 1] = False
            tokens, ranks = (part[stays].reshape(len(at), part.shape[1] - 1) for part in (tokens, ranks))
            tokens[rows, at] = best
            ranks[rows, at] = self._ranks(best, tokens[rows, at + 1])
            ranks[rows, at - 1] = self._ranks(tokens[rows, at - 1], best)  # before the first comes the last, always -1
        return found

    def _encode_long(self, words: list[bytes]) -> list[bytes]:
        """Words are laid out one after the other with -1 between."""
        joined = np.frombuffer(b"".join(words), np.uint8)
        owner = np.repeat(np.arange(len(words)), list(map(len, words)))
        codes = np.full(len(joined) + len(words) + 1, 256)
        codes[np.arange(len(joined)) + owner + 1] = joined
        tokens, size = self.bytes[codes].tolist(), len(codes)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        made_by, count = self.merged.get, self.count
        first = np.append(self.pairs[codes[:-1], codes[1:]], -1)
        pair = first.tolist()
        found = np.argsort(first, kind="stable")[np.count_nonzero(first < 0):]
        merges, starts = np.unique(first[found], return_index=True)
        places = dict(zip(merges.tolist(), (part.tolist() for part in np.split(found, starts[1:]))))
        queue = merges.tolist()
        while queue:
            merge = heappop(queue)
            found = sorted(places.pop(merge, ()))
            for done, at in enumerate(found, 1):
                if pair[at] != merge:
                    continue
                gone, left = after[at], before[at]
                right = after[gone]
                tokens[at], pair[at], pair[gone] = merge, -1, -1
                tokens[gone] = -2
                after[at], before[right] = right, at
                earlier = False
                for place, a, b in ((at, merge, tokens[right]), (left, tokens[left], merge)):
                    if a < 0 or b < 0:
                        continue
                    made = made_by(a * count + b, -1)
                    pair[place] = made
                    if made >= 0:
                        if made in places:
                            places[made].append(place)
                        else:
                            places[made] = [place]
                            heappush(queue, made)
                        if made < merge:
                            earlier = True
                if earlier and done < len(found):  # a better merge came up: it goes first
                    places.setdefault(merge, []).extend(found[done:])
                    heappush(queue, merge)
                    break
        left = np.array(tokens[1:], np.int32)
        left = left[left != -2]
        ends = 4 * np.flatnonzero(left == -1)
        raw = left.tobytes()
        return [raw[start:end] for start, end in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())]


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _encoder(shared: Broadcast, split: str = SPLIT) -> Task:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, find = MergeReplay(shared.value), regex.compile(split).findall
        known: dict[str, bytes] = {}  # packed numbers: a list of them would take several times the memory
        gc.disable()  # millions of small lists without cycles: scanning them takes a fifth of the time
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, 100):
                    part = batch.slice(start, 100)
                    texts = [find(text) if text else [] for text in part["text"].to_pylist()]
                    if len(known) > KNOWN_WORDS:
                        known = {}
                    new = list(set().union(*texts).difference(known))
                    raw = [word.encode() for word in new]
                    whole = [shared.value.get(word) for word in raw]
                    known.update((word, rank.to_bytes(4, sys.byteorder)) for word, rank in zip(new, whole) if rank is not None)
                    rest = [i for i, rank in enumerate(whole) if rank is None]
                    for first in range(0, len(rest), WORDS_AT_A_TIME):
                        some = rest[first:first + WORDS_AT_A_TIME]
                        known.update(zip((new[i] for i in some), replay.encode([raw[i] for i in some])))
                    flat = [b"".join(map(known.__getitem__, words)) for words in texts]
                    offsets = np.cumsum([0, *(len(tokens) // 4 for tokens in flat)], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(flat), np.int32)))],
                        ["doc_id", "tokens"])
        finally:
            gc.enable()
    return run


def _decoder(shared: Broadcast) -> Task:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in shared.value.items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, tokens.values.to_numpy().tolist())) if tokens.is_valid else None
                     for tokens in batch["tokens"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["tokens"], pa.array(texts, pa.binary())],
                                             ["doc_id", "tokens", "decoded"])
    return run


ENCODED, DECODED = "doc_id long, tokens array<int>", "doc_id long, tokens array<int>, decoded binary"


def encode(docs: DataFrame, ranks: dict[bytes, int], split: str = SPLIT) -> DataFrame:
    """``doc_id`` and ``tokens`` of every input row, in order, without special tokens.

    A null or empty text has no tokens. Repeated rows are encoded one by one and
    other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_encoder(docs.sparkSession.sparkContext.broadcast(ranks), split), ENCODED)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The input rows (``doc_id, tokens``) with the bytes that the tokens stand for in ``decoded``."""
    return encoded.mapInArrow(_decoder(encoded.sparkSession.sparkContext.broadcast(ranks)), DECODED)


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """:func:`encode` and then :func:`decode`, in one Python process per task instead of two."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    to_tokens, to_bytes = _encoder(shared), _decoder(shared)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: to_bytes(to_tokens(batches)), DECODED)


def token_digests(docs: DataFrame, ranks: dict[bytes, int], keep_tokens: bool = False) -> DataFrame:
    """Per document: its number of tokens and digests of the tokens and of the decoded text."""
    tokens = F.col("tokens")
    return encode_and_decode(docs, ranks).select(
        "doc_id", F.size(tokens).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(tokens.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *[tokens] * keep_tokens)


def default_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token digests of every document."""
    return token_digests(table(spark, root, "documents"), default_ranks())
