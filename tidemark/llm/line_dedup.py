"""Removes lines that repeat an earlier line of the corpus, up to one changed character.

Equal lines are reduced to their first place. For the rest, two lines are near
copies if they differ in one word, and there by one character that is inserted, left
out or replaced. Words with a digit must be equal: other numbers are other facts.
Near copies agree in their first or in their last half, so only lines that share a
half with another line go on. Those emit a key for every word of the other half
left out. Words that meet there are cut in two in the same way, and those that share
a half emit keys for every character left out. Each key is reduced to its earliest line before anything is
joined, so a key that a million lines share costs a million rows, not their pairs.
The edit distance of each pair found is then verified on the lines themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import BROADCAST_IDS, let, stored, table, with_ids

#: Lines below both lengths are only compared for equality: there, another character mostly
#: makes another word. Text without spaces counts as one word, so characters count as well.
LEAST_WORDS, LEAST_CHARACTERS = 5, 20
#: Words up to one character above this length are hashed again for every character left
#: out, longer ones from running sums, whose cost grows with the length and not its square.
SHORT_WORD = 100
WORDY = r"\S"


def _halves() -> Column:
    """Keys of the first and of the last half of a line."""
    half = F.floor(F.col("n") / 2).cast("int")
    return F.array(F.xxhash64(F.lit(0), "n", F.call_function("substring_index", F.col("line"), F.lit(" "), half)),
                   F.xxhash64(F.lit(1), "n", F.call_function("substring_index", F.col("line"), F.lit(" "), half - F.col("n").cast("int"))))


def _first_places(docs: DataFrame) -> DataFrame:
    """Every different line with a word: its hash, half keys and first place."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.where(F.col("line").rlike(WORDY)).withColumn(
        "n", F.length("line") - F.length(F.translate("line", " ", "")) + 1)
    halves = F.when((F.col("n") >= LEAST_WORDS) | (F.length("line") >= LEAST_CHARACTERS), _halves())
    return (lines.select(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit("second"), "line").alias("h2"),
                         F.struct("doc_id", "at").alias("place"), halves.alias("halves"))
            .groupBy("h1", "h2").agg(F.min("place").alias("place"), F.first("halves").alias("halves")))


def _meeting(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` more than one place has."""
    shared = rows.groupBy(key).agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a != b")
    return rows.join(stored(shared.select(key), "shared-keys"), key, "left_semi")  # a join of its own can split a common key


def _lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``places`` with their ``line``."""
    rest = [c for c in places.columns if c != "place"]
    wanted = stored(places.groupBy(F.col("place.doc_id").alias("doc")).agg(
        F.collect_list(F.struct(F.col("place.at").alias("at"), *rest)).alias("found")), "lines")
    texts = with_ids(docs, wanted.select(F.col("doc").alias("doc_id")))
    return (texts.join(wanted.hint("merge"), F.col("doc_id") == F.col("doc")).withColumn("lines", F.split("text", "\n"))
            .select("doc_id", "lines", F.inline("found"))
            .select(F.struct("doc_id", "at").alias("place"), *rest, F.get("lines", F.col("at")).alias("line")))


def _word_variants(lines: DataFrame) -> DataFrame:
    """``key, place, word`` for every word whose half is not the shared one.

    The key is made from all other words with their positions, so lines with equal
    keys differ in this word only.
    """
    def variants(words: Column) -> Column:
        n, half = F.size(words), F.floor(F.size(words) / 2)
        return let(F.transform(words, lambda word, i: F.xxhash64(word, i)), lambda hashes: let(
            F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b)), lambda every: F.filter(
                F.transform(words, lambda word, i: F.when(
                    (i >= half) == (F.col("shared") == 0),
                    F.struct(F.xxhash64(every.bitwiseXOR(F.get(hashes, i)), i, n).alias("key"), word.alias("word")))),
                lambda v: v.isNotNull() & ~v["word"].rlike("[0-9]"))))
    return lines.select("place", F.inline(let(F.split("line", " "), variants)))


def _sharing_a_half(words: DataFrame) -> DataFrame:
    """The words that have their first or last half in common with another word of their key.

    Words one character apart do, if both are cut where the shorter one has its middle.
    So each word is cut for its own length and for that of a word with a character less.
    """
    size = F.length("word")
    def halves(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        return [F.xxhash64("key", shorter, F.lit(0), F.left("word", half)),
                F.xxhash64("key", shorter, F.lit(1), F.right("word", shorter - half))]
    pieces = words.select("*", F.explode(F.array(*halves(size), *halves(size - 1))).alias("piece"))
    return _meeting(pieces, "piece").drop("piece").distinct()


@F.pandas_udf(T.ArrayType(T.LongType()))
def _long_word_hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Hashes of a word without its character 0, 1, ..., and at last of the whole word."""
    base = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
    inverse = np.uint64(pow(base, -1, 1 << 64))

    def hashes(word: str) -> np.ndarray:
        codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
        powers = np.cumprod(np.full(len(codes), base, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * powers)])
        without = sums[:-1] + (sums[-1] - sums[1:]) * inverse  # what follows moves up by one place
        return np.append(without, sums[-1]).view(np.int64)
    for words in batches:
        yield words.map(hashes)


def _character_variants(words: DataFrame) -> DataFrame:
    """``part, place`` for every character left out of a word, and for every gap between characters.

    Words with equal parts are one character apart: two that leave out the same place
    have another character there, and one with a gap lacks it.
    """
    short = _short_word_variants(words.where(F.length("word") <= SHORT_WORD + 1))
    long = words.where(F.length("word") > SHORT_WORD)  # words of the length between are in both, to meet either side
    if long.isEmpty():
        return short
    size = F.size("hashes") - 1
    found = long.select("place", "key", _long_word_hashes("word").alias("hashes"))
    left_out = F.transform(F.slice("hashes", F.lit(1), size), lambda h, i: F.xxhash64("key", F.lit("long"), i, h))
    gaps = let(F.element_at("hashes", -1), lambda h: F.transform(
        F.sequence(F.lit(0), size), lambda i: F.xxhash64("key", F.lit("long"), i, h)))
    return short.unionAll(found.select("place", F.explode(F.concat(left_out, gaps)).alias("part")))


def _short_word_variants(words: DataFrame) -> DataFrame:
    """The parts of :func:`_character_variants` from the text that is left."""
    def parts(word: Column, last: Column, skipped: int) -> Column:
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            "key", i, F.substr(word, F.lit(1), i), F.substr(word, i + 1 + skipped)))
    size = F.length("word")
    left_out = F.when(size > 0, parts(F.col("word"), size - 1, 1)).otherwise(F.array().cast("array<long>"))
    return words.select("place", F.explode(F.concat(left_out, parts(F.col("word"), size, 0))).alias("part"))


def _edit_distance_is_one(a: Column, b: Column) -> Column:
    """Whether one character is replaced, inserted or left out between two texts.

    The length of their equal start is found by bisection, so the cost does not grow with
    the square of the length, as that of ``levenshtein`` does."""
    start = F.aggregate(F.sequence(F.lit(30), F.lit(0)), F.lit(0), lambda known, bit: let(
        known + F.call_function("shiftleft", F.lit(1), bit), lambda more: F.when(
            (more <= F.least(F.length(a), F.length(b))) & (F.left(a, more) == F.left(b, more)), more).otherwise(known)))
    return (a != b) & let(start, lambda n: (F.substr(a, n + 2) == F.substr(b, n + 2))
                          | (F.substr(a, n + 2) == F.substr(b, n + 1)) | (F.substr(a, n + 1) == F.substr(b, n + 2)))


def near_copies(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The places whose line is a near copy of an earlier line that is none itself."""
    halves = places.select("place", F.posexplode("halves").alias("shared", "half"))
    lines = _lines_at(docs, _meeting(halves, "half").select("place", "shared"))
    words = _meeting(stored(_word_variants(lines), "word-variants"), "key")
    words = stored(_sharing_a_half(stored(words, "meeting-words")), "half-equal-words")
    parts = stored(_character_variants(words), "character-variants")
    earliest = parts.groupBy("part").agg(F.min("place").alias("other"), F.max("place").alias("last")).where("other != last").drop("last")
    pairs = stored(parts.join(earliest, "part").where("other != place").select("place", "other").distinct(), "line-pairs")
    both = stored(_lines_at(docs, pairs.select("place").union(pairs.select("other")).distinct()), "pair-lines")
    found = (pairs.join(both, "place")
             .join(both.select(F.col("place").alias("other"), F.col("line").alias("other_line")), "other")
             .where(_edit_distance_is_one(F.col("line"), F.col("other_line"))))
    found = stored(found.select("place", "other"), "near-lines")
    return found.join(found.select(F.col("place").alias("other")).distinct(), "other", "left_anti").select("place").distinct()


def dedup_lines(docs: DataFrame, count_as: str = "n_removed") -> DataFrame:
    """The input rows with repeated lines taken out of ``text``, and their number in the column ``count_as``.

    A line goes if an equal line comes before it in the order of ``doc_id`` and line,
    or a near copy that is not itself a near copy of an earlier line. Near copies have
    at least five words (parts between single spaces) or 20 characters and differ by one
    character of one word; that word has no digit. Lines without a word stay. A null text stays null
    and an empty one empty; a text that loses every line becomes empty. Of rows that
    share a ``doc_id``, all keep the lines that the id keeps; rows without an id are left
    as they are. An input column with the name ``count_as`` is replaced.
    """
    docs = docs.drop(count_as)
    named = docs.where("doc_id is not null").select("doc_id", "text")
    places = stored(_first_places(named), "line-places")
    kept = places.select("place").join(near_copies(named, places), "place", "left_anti")
    kept = kept.groupBy(F.col("place.doc_id").alias("_doc")).agg(F.sort_array(F.collect_list("place.at")).alias("_kept"))
    wordy = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(WORDY)))
    sizes = named.where(F.col("text").rlike(WORDY)).select(F.col("doc_id").alias("_doc"), wordy.alias("_lines")).distinct()
    losing = sizes.join(kept, "_doc", "left").where(F.coalesce(F.size("_kept"), F.lit(0)) < F.col("_lines"))
    losing = stored(losing.groupBy("_doc").agg(F.first("_kept").alias("_kept")), "changed-texts")

    def cleaned(rows: DataFrame) -> DataFrame:
        """All lines without a word, and those kept."""
        chosen = let(F.split("text", "\n"), lambda lines: F.transform(F.sort_array(F.concat(
            F.coalesce("_kept", F.array().cast("array<int>")),
            F.filter(F.transform(lines, lambda line, i: F.when(~line.rlike(WORDY), i)), lambda i: i.isNotNull()))),
            lambda i: F.get(lines, i)))
        rows = rows.withColumn("_chosen", F.when(F.col("_doc").isNotNull(), chosen))
        left = F.when(F.col("_doc").isNull(), F.col("text")).otherwise(F.array_join("_chosen", "\n"))
        gone = F.when(F.col("_doc").isNull(), F.when(F.col("text").isNotNull(), 0)).otherwise(F.size(F.split("text", "\n")) - F.size("_chosen"))
        return rows.select(*[left.alias("text") if c == "text" else F.col(c) for c in docs.columns], gone.alias(count_as))

    if losing.count() > BROADCAST_IDS:
        return cleaned(docs.join(losing.hint("merge"), F.col("doc_id") == F.col("_doc"), "left"))
    ids = F.broadcast(losing.select("_doc"))  # only texts that lose a line are shuffled
    same = docs.join(ids, F.col("doc_id") == F.col("_doc"), "left_anti")
    changed = docs.join(ids, F.col("doc_id") == F.col("_doc"), "left_semi")
    return cleaned(changed.join(losing.hint("merge"), F.col("doc_id") == F.col("_doc"))).unionAll(
        same.select("*", F.when(F.col("text").isNotNull(), 0).alias(count_as)))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its remaining text and the number of lines removed."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "text", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"))
