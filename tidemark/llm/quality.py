"""Quality verdicts from a cascade of text rules.

Every document gets its base counts. The remaining rules only decide documents
that pass the base limits, and run as one short-circuit expression: a document
meets the next rule only while none has rejected it. The order is chosen per
run: each rule's time and share of rejections are measured on a small sample and
rules are tried by rejections per second. The order changes the cost, never the
verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import let, table

#: About so many documents are used to time the rules; only the order of the rules depends on them.
SAMPLE_ROWS = 1000
#: Shorter times than this can't be told from a job's own.
LEAST_SECONDS = 0.001
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


#: Each rule rejects a document when its SQL condition holds.
RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "shouting": r"length(regexp_replace(text, r'\P{Lu}+', '')) > 0.5 * word_chars",
    "exclamations": "length(text) - length(translate(text, '!', '')) > 0.2 * n_words",
    "no_sentence": "NOT text RLIKE '[.!?:;,。！？]'",
}


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def base_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the counts that every document gets.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice. Windows are sorted by hash within their row, so equal ones are
    neighbours and a long text costs n log n.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeated(words).alias("n_repeat_words")))
    repeats = let(lines, lambda ls: F.struct(
        F.size(ls).cast("long").alias("n_lines"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")))
    return docs.select(
        "doc_id", text.alias("text"), counts.alias("words"), repeats.alias("lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols")).select(
        "doc_id", "text", "words.*", "lines.*", "word_chars", "n_symbols")


def _repeated(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice."""
    windows = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))),
        1, F.greatest(F.size(words) - 2, F.lit(0)))
    twice = let(F.sort_array(windows), lambda ordered: F.filter(ordered, lambda w, i: F.coalesce(
        (w["hash"] == F.get(ordered, i - 1)["hash"]) | (w["hash"] == F.get(ordered, i + 1)["hash"]), F.lit(False))))
    return let(F.sort_array(F.transform(twice, lambda w: w["at"])), lambda at: F.aggregate(
        F.transform(at, lambda a, i: F.least(F.lit(3), F.get(at, i + 1) - a)),
        F.lit(0).cast("long"), lambda total, n: total + n))


def rule_order(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """The rules by rejections per second on a sample of counted documents, best first."""
    sample = sample.where(~F.col("base_failed")).persist()
    sample.count()

    def measured(rule: str) -> tuple[float, float]:
        """The rule's share of rejections and the seconds of a job that tries it."""
        seconds = []
        for _ in range(3):  # the first run also compiles
            began = time.perf_counter()
            share = sample.agg(F.avg(F.expr(rule).cast("double"))).first()[0] or 0.0
            seconds.append(time.perf_counter() - began)
        return share, min(seconds)

    _, overhead = measured("n_words < 0")  # what a job takes beside its rule
    gain = {}
    for name, rule in rules.items():
        share, seconds = measured(rule)
        gain[name] = share / max(seconds - overhead, LEAST_SECONDS)
    sample.unpersist()
    return sorted(rules, key=lambda name: -gain[name])


def judge(docs: DataFrame, rules: dict[str, str] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The base counts of every document with ``base_failed`` and ``kept``.

    A document fails the base limits with fewer than 50 words or with more than
    half of its words in repeated windows; it is kept if it passes them and no
    rule rejects it. A null or empty text has no words and fails. Repeated rows
    are judged one by one and other columns are ignored.
    """
    rules = rules or RULES
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # taken from all over the table, before anything is counted
    sample = docs.sample(min(1.0, sample_rows / max(1, docs.count())), seed=1)
    verdict = F.when(F.col("base_failed"), False)
    for name in rule_order(base_counts(sample).withColumn("base_failed", failed), rules):
        verdict = verdict.when(F.expr(rules[name]), False)
    return base_counts(docs).withColumn("base_failed", failed).withColumn("kept", verdict.otherwise(True))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
