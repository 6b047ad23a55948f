"""Removes passages that repeat an earlier one anywhere in the corpus.

Texts are cut into sentences. For every sentence, the shortest runs of consecutive
sentences with enough words that start and that end there are hashed, so the runs
inside a passage cover it up to both its ends. Equal runs are joined over all
documents. The first run in document order stays; the sentences of every other one
are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table

#: Words that a run of sentences must have. Shorter repeats are common phrases.
RUN_WORDS = 20
#: A sentence with the white space after it: up to closing punctuation before a space, or a line's end.
_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+(?!\s)[^.!?\n]*)*(?:[.!?]+\s+|\n\s*|[.!?]*$)")


def sentences(text: str) -> list[tuple[int, int]]:
    """Offsets of consecutive sentences that together cover the text."""
    return [m.span() for m in _SENTENCE.finditer(text) if m.end() > m.start()]


def sentence_runs(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``hash, doc_id, first, last`` of the runs that start or end at each sentence, if the text has them.

    A run is compared by its words alone, so other white space does not matter.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            hashes, owners, firsts, lasts = [], [], [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                parts = [text[a:b].split() for a, b in sentences(text)]
                ends = np.cumsum([0, *map(len, parts)])
                last = np.searchsorted(ends, ends[:-1] + run_words).tolist()  # sentences up to here are in the run
                first = (np.searchsorted(ends, ends[1:] - run_words, side="right") - 1).tolist()
                found = [(i, j) for i, j in enumerate(last) if j <= len(parts) and parts[i]]
                found += [(i, j) for j, i in enumerate(first, 1) if i >= 0 and parts[j - 1] and last[i] != j]
                joined = [" ".join(p) for p in parts]
                hashes += [digest(" ".join(filter(None, joined[i:j]))) for i, j in found]
                owners += [doc] * len(found)
                firsts += [i for i, _ in found]
                lasts += [j for _, j in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(hashes, np.uint64).view(np.int64)), pa.array(owners, pa.int64()),
                 pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())], ["hash", "doc_id", "first", "last"])
    return (docs.where("doc_id is not null and text is not null").select("doc_id", "text")
            .mapInArrow(run, "hash long, doc_id long, first int, last int"))


def repeated_runs(runs: DataFrame) -> DataFrame:
    """The runs that equal an earlier one, by ``doc_id`` and sentence."""
    place = F.struct("doc_id", "first")
    earliest = runs.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    earliest = stored(earliest.select("hash", "a"), "earliest")  # a join of its own can split a common hash
    return runs.join(earliest, "hash").where(place > F.col("a")).select("doc_id", "first", "last")


def remove_repeats(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``n_sentences``, ``n_removed`` and the ``removed``
    stretches (character offsets in the input, ends exclusive) of every input row.

    A null text stays null. A text that repeats an earlier one completely becomes
    empty. Texts with fewer than ``run_words`` words are never changed. Rows that
    share a ``doc_id`` count as one place and lose the same sentences; rows
    without an id stay as they are. Other columns are ignored.
    """
    again = repeated_runs(stored(sentence_runs(docs, run_words), "sentence-runs"))
    again = again.groupBy(F.col("doc_id").alias("doc")).agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "runs"))):
                places = sentences(text or "")
                gone = np.zeros(len(places) + 1, np.int32)
                for r in runs or ():
                    if r["last"] <= len(places):
                        gone[r["first"]] += 1
                        gone[r["last"]] -= 1
                gone = np.cumsum(gone)[:-1] > 0
                removed: list[dict] = []
                for (a, b), out in zip(places, gone.tolist()):
                    if out and removed and removed[-1]["end"] == a:
                        removed[-1]["end"] = b
                    elif out:
                        removed.append({"start": a, "end": b})
                left = text if not removed else "".join(text[a:b] for (a, b), out in zip(places, gone) if not out)
                rows.append({"doc_id": doc, "text": left, "n_sentences": len(places), "n_removed": int(gone.sum()),
                             "removed": removed})
            yield pa.RecordBatch.from_pylist(rows, schema)

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_sentences", pa.int64()),
                        ("n_removed", pa.int64()), ("removed", pa.list_(span))])
    return (docs.select("doc_id", "text").join(again.hint("merge"), F.col("doc_id") == F.col("doc"), "left").drop("doc")
            .mapInArrow(run, "doc_id long, text string, n_sentences long, n_removed long, "
                             "removed array<struct<start:int,end:int>>"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeats(table(spark, root, "documents"))
