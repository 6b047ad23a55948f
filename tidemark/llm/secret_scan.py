"""Finds credentials in documents through a trigram index.

For every rule, the trigrams that any match must contain are derived from its
regular expression as a Boolean query. The index lists, for each of these
trigrams, the documents that contain it in either case; a rule's expression runs
only on documents whose postings satisfy its query. A rule whose matches need no
fixed trigram runs on every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import BROADCAST_IDS, stored, table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)

#: A part of a pattern with more spellings than this counts as unknown text.
MOST_SPELLINGS = 64

Query = list[list[frozenset[str]]]


def _spellings(node) -> set[str] | None:
    """Every text a parsed node can match, in lower case; None if there are too many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        options = [_joined(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _joined(nodes) -> set[str] | None:
    texts = {""}
    for node in nodes:
        more = _spellings(node)
        if more is None or len(texts) * len(more) > MOST_SPELLINGS:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def trigram_query(pattern: str) -> Query:
    """All of these, each any of these, each a set of trigrams that must all occur.

    Stretches of the pattern with known spellings give one condition each. An
    empty list means that a match need not contain any fixed trigram.
    """
    def conditions(nodes) -> Query:
        out, texts = [], {""}
        for node in [*nodes, None]:
            more = None if node is None else _spellings(node)
            if more is not None and len(texts) * len(more) <= MOST_SPELLINGS:
                texts = {a + b for a in texts for b in more}
                continue
            sets = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts}
            if all(sets):
                out.append([s for s in sets if not any(other < s for other in sets)])
            texts = more or {""}
            if more is None and node is not None and node[0] is op.SUBPATTERN:
                out += conditions(node[1][-1])
        return out
    return conditions(regex_parser.parse(pattern))


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``trigram, doc_id`` of the given trigrams in the lower-cased texts."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    present = F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams])
    return lowered.select("doc_id", F.explode(F.array_compact(present)).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Per document, the rules whose trigram query its postings satisfy."""
    has = F.collect_set("trigram").alias("has")  # at most the trigrams of the rules
    met = [F.when(_satisfied(query), F.lit(kind)) for kind, query in queries.items()]
    return (index.groupBy("doc_id").agg(has)
            .select(F.col("doc_id").alias("candidate"), F.array_compact(F.array(*met)).alias("rules"))
            .where(F.size("rules") > 0))


def _satisfied(query: Query) -> Column:
    met = F.lit(True)
    for options in query:
        one = F.lit(False)
        for needed in options:
            one |= F.size(F.array_intersect("has", F.array(*map(F.lit, sorted(needed))))) == len(needed)
        met &= one
    return met


def _spans(rule: Rule, order: int) -> Column:
    """Kept matches as structs; a match starts after all texts and matches before it."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    nothing = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["before"])
        end = start + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(m["value"]) >= rule.least, F.array_append(state["found"], span))
        return F.struct(end.alias("at"), kept.otherwise(state["found"]).alias("found"))

    return F.aggregate(matches, nothing, step, lambda state: state["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``spans``: start, end (code points, end exclusive) and kind of every
    secret, by start and then in the order of the rules.

    Matches of one rule do not overlap; those of different rules may. A null or
    empty text has no spans. Repeated rows are scanned one by one and other
    columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for options in query for s in options for t in s})
    if trigrams:
        found = stored(candidates(trigram_index(docs, trigrams), queries), "candidates")
        if found.count() <= BROADCAST_IDS:  # a few short words each
            found = F.broadcast(found)
        docs = docs.join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    else:
        docs = docs.withColumn("rules", F.array().cast("array<string>"))
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    parts = []
    for order, rule in enumerate(rules):
        if rule.kind in queries:
            wanted = F.array_contains("rules", rule.kind)
        else:  # a cheap test for one long enough run before the positions are worked out
            wanted = F.col("text").rlike(_at_least(rule))
        parts.append(F.when(wanted, _spans(rule, order)).otherwise(empty))
    return docs.select("doc_id", F.sort_array(F.concat(*parts)).alias("spans"))


def _at_least(rule: Rule) -> str:
    """A pattern found wherever the rule has a match, narrower for one repeated class."""
    nodes = regex_parser.parse(rule.pattern)
    single = len(nodes) == 1 and nodes[0][0] is op.MAX_REPEAT and rule.group == 0 and rule.pattern.endswith("+")
    return f"{rule.pattern[:-1]}{{{rule.least}}}" if single else rule.pattern


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the base kinds per document, all spans, and a digest of the base spans."""
    base = [rule.kind for rule in BASE_RULES]
    spans = F.col("spans")

    def text(part: Column) -> Column:
        return F.array_join(F.transform(part, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(table(spark, root, "documents")).select(
        "doc_id", *map(count, base), F.sha2(text(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        text(spans).alias("spans"))
