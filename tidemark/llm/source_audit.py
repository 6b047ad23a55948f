"""Shows how the word use of each source differs from that of its language.

A term's share of a group is compared with its share of another by a smoothed
squared difference. That value depends only on how often the term occurs in both,
and few different pairs of counts occur. So terms are first grouped into cells of
equal counts; values are worked out once per cell, and only the terms of the cells
that reach a group's top ranks are listed by name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table, utf8

#: Everything in ASCII but letters ends a term, and only these letters are put in lower case.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()
#: Terms that a task counts before it passes its counts on. Bounds its memory, not the result.
TASK_TERMS = 500_000
#: Terms in fewer documents of their language are left out.
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share in parts of a thousand million, rounded down; exact at any size."""
    wide = "decimal(20,0)"
    above = (count.cast(wide) + 2).cast(wide) * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", above, (total + 2 * terms).cast(wide)) + 1


def divergence(p: Column, q: Column) -> Column:
    """The squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _term_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and term: its occurrences and the documents that have it.

    Tasks count on their own and pass on what they have when they know ``TASK_TERMS`` terms."""
    def counts(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, in_docs) in found.items():
            terms = list(n)
            for at in range(0, len(terms), 50_000):
                part = terms[at:at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part)), pa.array([source] * len(part)), pa.array(part, pa.binary()).cast(pa.string()),
                     pa.array(map(n.__getitem__, part), pa.int64()), pa.array(map(in_docs.__getitem__, part), pa.int64())],
                    ["lang", "source", "term", "n", "in_docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, known = {}, 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), utf8(batch["text"])):
                if (lang, source) not in found:
                    found[lang, source] = Counter(), Counter()
                n, in_docs = found[lang, source]
                terms, before = text.translate(TERM_BYTES).split(), len(n)
                n.update(terms)
                in_docs.update(set(terms))
                known += len(n) - before
                if known >= TASK_TERMS:
                    yield from counts(found)
                    found, known = {}, 0
        yield from counts(found)
    partial = docs.mapInArrow(run, "lang string, source string, term string, n long, in_docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("in_docs").alias("in_docs"))


def _kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """Each kept term of a language with its count there and in every source that has it."""
    return (_term_counts(docs).groupBy("lang", "term")
            .agg(F.sum("n").alias("lang_n"), F.sum("in_docs").alias("in_docs"),
                 F.sort_array(F.collect_list(F.struct("source", "n"))).alias("sources"))
            .where(F.col("in_docs") >= least_documents).drop("in_docs"))


def _top_terms(by_source: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    """The terms that a source uses more than its language does, by value."""
    p = share(F.col("n"), F.col("total"), F.col("terms"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = (by_source.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("size"))
             .join(groups, ["lang", "source"]).withColumns({"p": p, "q": q}).where("p > q")
             .select("lang", "source", "n", "lang_n", "size", divergence(F.col("p"), F.col("q")).alias("value")))
    cells = stored(cells, "count-cells")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size"))
              .withColumn("_at", F.row_number().over(best)).where(F.col("_at") <= ranks)  # each value has a term at least
              .withColumn("above", F.sum("size").over(best) - F.col("size")).where(F.col("above") < ranks))
    chosen = cells.join(values.select("lang", "source", "value"), ["lang", "source", "value"], "left_semi")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (by_source.join(chosen.drop("size"), ["lang", "source", "n", "lang_n"])
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks))


def _source_pairs(kept: DataFrame, by_source: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed values of all kept terms for each two sources of a language.

    Terms that only one of the two has, or neither, are not listed: their part
    follows from each source's own counts. What a term in both adds to that is
    worked out per cell of equal counts.
    """
    pairs = kept.select("lang", F.explode(F.flatten(F.transform("sources", lambda a: F.transform(
        F.filter("sources", lambda b: b["source"] > a["source"]),
        lambda b: F.struct(a["source"].alias("a"), b["source"].alias("b"), a["n"].alias("n_a"), b["n"].alias("n_b")))))).alias("p"))
    both = pairs.groupBy("lang", "p.a", "p.b", "p.n_a", "p.n_b").agg(F.count("*").alias("size"))
    own = by_source.groupBy("lang", "source", "n").agg(F.count("*").alias("size"))
    none = F.lit(0).cast("long")
    a = groups.select("lang", F.col("source").alias("a"), F.col("total").alias("total_a"), "terms")
    b = groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b"))
    two = a.join(b, "lang").where("a != b")  # as many rows as the result

    def value(n_a: Column, n_b: Column) -> Column:
        return divergence(share(n_a, F.col("total_a"), F.col("terms")), share(n_b, F.col("total_b"), F.col("terms")))

    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    neither = two.where("terms > 0 and a < b").select("lang", "a", "b", (F.col("terms") * value(none, none)).alias("value"))
    only = (own.withColumnRenamed("source", "a").join(two, ["lang", "a"])
            .select("lang", low, high, (F.col("size") * (value(F.col("n"), none) - value(none, none))).alias("value")))
    met = both.join(two, ["lang", "a", "b"]).select("lang", "a", "b", (F.col("size") * (
        value(F.col("n_a"), F.col("n_b")) - value(F.col("n_a"), none) - value(none, F.col("n_b")) + value(none, none))).alias("value"))
    every = two.where("a < b").select("lang", "a", "b", none.alias("value"))
    sums = every.unionAll(neither).unionAll(only).unionAll(met).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    sides = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (sums.select("lang", "value", F.inline(sides))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank")))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from the others: ``lang, source, part, item, value, rank``.

    Part ``pair`` ranks all other sources of the language by how differently they use
    its terms, part ``term`` the terms that the source uses more than the language does.
    Equal values are ranked by the item's bytes. A null text, language or source is
    the empty text; a source without terms is compared like any other, and with
    no kept term all values are 0. Repeated rows are documents of their own.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(_kept_terms(docs, least_documents), "kept-terms")
    by_source = kept.select("lang", "term", "lang_n", F.inline("sources"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (docs.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
              .na.fill(0, ["terms", "lang_total", "total"]))
    groups = stored(groups, "source-totals")
    return _source_pairs(kept, by_source, groups).unionAll(_top_terms(by_source, groups, top_terms))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The differences between the sources of the documents, language by language."""
    return audit_sources(table(spark, root, "documents"))
