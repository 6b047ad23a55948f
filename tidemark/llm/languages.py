"""Labels the language of every word with a linear-chain conditional random field.

A word's score for a language is the sum of learned weights of its affixes, its
character trigrams and its entry in the lexicon of the training words; learned
transitions tie neighbouring words. Forward-backward sums over all labellings, so
a passage in another language keeps its own label, and a document's language is
the one with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import table

#: Training data: about so many labelled documents of each language, with their whole texts.
ROWS_PER_LANGUAGE = 200
#: Length of a training sequence and mean length of a stretch in one language, in words.
SEQUENCE_WORDS, STRETCH_WORDS = 60, 30
WEIGHTS = 1 << 17
ROUNDS = 25
#: Words labelled together, and words whose scores a task remembers. They bound memory, not results.
BATCH_WORDS = 200_000
KNOWN_WORDS = 200_000
UNKNOWN = "und"

#: Everything in ASCII but letters ends a word.
_LETTERS = bytes(c if chr(c).isalpha() and c < 128 or c > 127 else 32 for c in range(256))


def words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_LETTERS).split()


def features(word: bytes) -> list[int]:
    """Rows of the weight table for prefixes, suffixes, trigrams and the word itself."""
    w = b"<" + word + b">"
    parts = [b"^" + w[:2], b"^" + w[:3], b"^" + w[:4], b"$" + w[-2:], b"$" + w[-3:], b"$" + w[-4:], w]
    parts += [w[i:i + 3] for i in range(len(w) - 2)]
    return [crc32(p) & (WEIGHTS - 1) for p in parts]


def _scores(vocabulary: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The summed weights of every word, worked out for a few thousand words at a time."""
    parts = [np.zeros((0, weights.shape[1]), np.float32)]
    for at in range(0, len(vocabulary), 5000):
        found = [features(w) for w in vocabulary[at:at + 5000]]
        flat = np.fromiter((f for fs in found for f in fs), np.int64)
        parts.append(np.add.reduceat(weights[flat], np.cumsum([0, *map(len, found)][:-1]), axis=0))
    return np.concatenate(parts)


def marginals(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over many sequences side by side.

    ``emissions`` holds the positive scores of all words, sequence after sequence;
    returns each word's probability of every label.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), "left")  # sequences longer than each step
    forward = np.empty_like(emissions)
    state = np.ones((len(order), emissions.shape[1]), emissions.dtype)
    for step in range(longest):
        at = starts[:active[step]] + step
        state = state[:len(at)] * emissions[at] if step == 0 else (state[:len(at)] @ transitions) * emissions[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    back = np.ones((len(order), emissions.shape[1]), emissions.dtype)
    for step in reversed(range(longest)):
        at = starts[:active[step]] + step
        now = back[:len(at)]
        both = forward[at] * now
        forward[at] = both / both.sum(axis=1, keepdims=True)
        now = (now * emissions[at]) @ transitions.T
        back[:len(at)] = now / now.sum(axis=1, keepdims=True)
    return forward


def _positive(scores: np.ndarray) -> np.ndarray:
    """Exponentials of scores, scaled per word and kept above zero."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)).astype(np.float32)


def train(rows: list[tuple[str, str]], seed: int = 7) -> dict:
    """Fit the field to ``(language, text)`` rows.

    Sequences are put together from stretches of different rows, so that the
    transitions see changes of language.
    """
    languages = sorted({language for language, _ in rows})
    rng = np.random.default_rng(seed)
    known: dict[bytes, int] = {}
    stretches = []
    for language, text in rows:
        ids = [known.setdefault(w, len(known)) for w in words(text)]
        start = 0
        while start < len(ids):
            size = int(rng.geometric(1 / STRETCH_WORDS))
            stretches.append((ids[start:start + size], languages.index(language)))
            start += size
    weights = np.zeros((WEIGHTS, max(1, len(languages))), np.float32)
    transitions = np.zeros((weights.shape[1],) * 2, np.float32)
    if len(languages) > 1:
        order = rng.permutation(len(stretches))
        ids = np.concatenate([np.array(stretches[i][0]) for i in order])
        labels = np.concatenate([np.full(len(stretches[i][0]), stretches[i][1]) for i in order])
        count = max(1, len(ids) // SEQUENCE_WORDS)
        lengths = np.array([len(part) for part in np.array_split(ids, count)])
        inside = np.ones(len(ids) - 1, bool)
        inside[np.cumsum(lengths)[:-1] - 1] = False
        found = [features(w) for w in known]
        flat = np.fromiter((f for fs in found for f in fs), np.int64)
        owner = np.repeat(np.arange(len(found)), [len(fs) for fs in found])
        steps, moves = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
        gold = np.eye(len(languages), dtype=np.float32)[labels]
        gold_moves = np.einsum("ta,tb->ab", gold[:-1][inside], gold[1:][inside])
        for _ in range(ROUNDS):
            scores = _scores_of(weights, flat, owner, len(found))
            emissions, moving = _positive(scores[ids]), np.exp(transitions)
            p = marginals(emissions, lengths, moving)
            by_word = _sum_rows(gold - p, ids, len(found))
            gradient = _sum_rows(by_word[owner], flat, WEIGHTS) - 0.01 * weights
            steps += gradient ** 2
            weights += 0.3 * gradient / np.sqrt(steps)
            pairs = p[:-1][inside][:, :, None] * p[1:][inside][:, None, :] * moving
            move = gold_moves - (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            moves += move ** 2
            transitions += 0.3 * move / np.sqrt(moves)
    return {"languages": languages, "weights": weights, "transitions": np.exp(transitions)}


def _sum_rows(values: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1).astype(np.float32)


def _scores_of(weights: np.ndarray, flat: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    return _sum_rows(weights[flat], owner, size)


def training_rows(labelled: DataFrame, rows: int = ROWS_PER_LANGUAGE) -> list[tuple[str, str]]:
    """A bounded sample of ``lang, text`` rows, spread over all rows by a hash of their id."""
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows / n))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.try_element_at(share, F.col("lang")) * 1_000_000
    found = (labelled.where(chosen).select("lang", "text", "doc_id")
             .limit(2 * rows * len(counts)).collect())
    return [(r["lang"], r["text"]) for r in sorted(found, key=lambda r: (r["doc_id"] is None, r["doc_id"]))]


def label(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id, lang_pred, score`` and ``stretches`` of every input row.

    ``score`` is the language's mean probability over the words; ``stretches``
    lists the runs of words in one language. A text that is null or has no letter
    is ``und`` with score 0, as is every text if the model knows no language.
    Repeated rows are labelled one by one and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model["languages"], UNKNOWN], object)
        known: dict[bytes, int] = {}
        scores = np.zeros((0, model["weights"].shape[1]), np.float32)

        def flush(docs: list, ids: list[np.ndarray], new: list[bytes]) -> pa.RecordBatch:
            nonlocal scores
            scores = np.concatenate([scores, _positive(_scores(new, model["weights"]))]) if new else scores
            lengths = np.array([len(i) for i in ids])
            p = marginals(scores[np.concatenate(ids)], lengths, model["transitions"])
            ends = np.cumsum(lengths)
            some = np.flatnonzero(lengths)
            best, score = np.full(len(docs), len(names) - 1), np.zeros(len(docs))
            if len(some):
                mean = np.add.reduceat(p.astype(np.float64), (ends - lengths)[some], axis=0) / lengths[some, None]
                best[some], score[some] = mean.argmax(axis=1), np.minimum(mean.max(axis=1), 1)
            labels = p.argmax(axis=1)
            first = np.ones(len(labels), bool)
            first[1:] = labels[1:] != labels[:-1]
            first[(ends - lengths)[some]] = True
            starts = np.flatnonzero(first)
            runs = pa.StructArray.from_arrays([pa.array(names[labels[starts]], pa.string()),
                                               pa.array(np.diff(np.r_[starts, len(labels)]), pa.int32())], ["lang", "words"])
            offsets = np.searchsorted(starts, np.r_[0, ends]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(names[best], pa.string()), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(offsets), runs)], ["doc_id", "lang_pred", "score", "stretches"])

        docs, ids, new, size = [], [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                text = text.as_py()
                found = words(text) if text and model["languages"] and any(map(str.isalpha, text)) else []
                before = len(known)
                numbers = np.fromiter((known.setdefault(w, len(known)) for w in found), np.int64, len(found))
                if len(known) > before:
                    new += list(known)[before:] if before == 0 else _last(known, len(known) - before)
                docs.append(doc.as_py())
                ids.append(numbers)
                size += len(numbers)
                if size >= BATCH_WORDS:
                    yield flush(docs, ids, new)
                    docs, ids, new, size = [], [], [], 0
                    if len(known) > KNOWN_WORDS:
                        known, scores = {}, scores[:0]
        if docs:
            yield flush(docs, ids, new)
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, stretches array<struct<lang:string,words:int>>")


def _last(known: dict[bytes, int], count: int) -> list[bytes]:
    """The entries added last, in order."""
    newest = [word for word, _ in zip(reversed(known), range(count))]
    return newest[::-1]


def held_out() -> F.Column:
    """Documents that are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit(docs: DataFrame) -> dict:
    """A model of the languages that ``docs`` are labelled with."""
    return train(training_rows(docs.where(~F.coalesce(held_out(), F.lit(False)))))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = table(spark, root, "documents")
    return label(docs, fit(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "stretches")
