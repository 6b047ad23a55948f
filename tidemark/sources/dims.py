"""The two dimension files: address ranges and province codes.

Address ranges are ``|``-separated lines; fields 2 and 3 are the inclusive
numeric bounds and field 6 the province. Province codes are ``code name``
lines split on single spaces.

Range checks (inversion, bounds, overlap) are distributed: overlaps are found
inside /16 address buckets, so no step needs the whole file in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import BLANK_PATTERN, DIGITS_PATTERN, digits_compare
from tidemark.session import workspace

MAX_IPV4 = 4294967295
# Addresses per bucket are 2**BUCKET_BITS; buckets also drive the range join.
BUCKET_BITS = 16
# Addresses that are laid over each other in one array: 2**OVERLAY_BITS.
OVERLAY_BITS = 20


class InvalidRangesError(ValueError):
    """The range file has inverted, out-of-range or overlapping ranges."""


def range_lines(lines: DataFrame) -> DataFrame:
    """Classify each distinct line of the range file.

    Columns: line, blank, is_range, ip_start, ip_end, province, inverted,
    out_of_range, first and last. Bounds are compared as digit strings, so
    arbitrarily long numbers are classified exactly; ``first`` and ``last`` are the
    valid addresses that a range holds, null if it holds none.
    """
    parts = F.split(F.col("line"), r"\|", -1)
    staged = lines.select("line").distinct().select("line", parts.alias("_f"))
    start_txt, end_txt = F.get("_f", 2), F.get("_f", 3)
    is_range = (F.size("_f") >= 7) & start_txt.rlike(DIGITS_PATTERN) & end_txt.rlike(DIGITS_PATTERN)
    max_txt = F.lit(str(MAX_IPV4))
    out_of_range = (digits_compare(start_txt, max_txt) > 0) | (digits_compare(end_txt, max_txt) > 0)
    inverted = digits_compare(start_txt, end_txt) > 0
    holds = is_range & ~inverted & (digits_compare(start_txt, max_txt) <= 0)
    return staged.select(
        "line",
        F.when(holds, start_txt.try_cast("bigint")).alias("first"),
        F.when(holds, F.when(digits_compare(end_txt, max_txt) > 0, MAX_IPV4)
               .otherwise(end_txt.try_cast("bigint"))).alias("last"),
        F.col("line").rlike(BLANK_PATTERN).alias("blank"),
        is_range.alias("is_range"),
        F.when(is_range & ~out_of_range, start_txt.cast("bigint")).alias("ip_start"),
        F.when(is_range & ~out_of_range, end_txt.cast("bigint")).alias("ip_end"),
        F.when(is_range, F.get("_f", 6)).alias("province"),
        (is_range & inverted).alias("inverted"),
        (is_range & out_of_range).alias("out_of_range"),
    )


def _overlapping_lines(classified: DataFrame) -> DataFrame:
    """Lines of well-formed ranges that share an address with another line.

    Each range is listed once per /16 bucket it touches; two ranges overlap
    only if they share a bucket, and inside a bucket sorted by start a range
    overlaps an earlier one exactly when its start is at most the running
    maximum of earlier ends (and the earlier one when the next start is at
    most its end).
    """
    ranges = classified.where("first is not null")
    bucketed = ranges.select(
        "line", "first", "last",
        F.explode(F.sequence(F.shiftright("first", BUCKET_BITS),
                             F.shiftright("last", BUCKET_BITS))).alias("_bucket"))
    order = Window.partitionBy("_bucket").orderBy("first", "last", "line")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = bucketed.select(
        "line",
        ((F.max("last").over(earlier) >= F.col("first"))
         | (F.lead("first").over(order) <= F.col("last"))).alias("_overlap"))
    return flagged.where("_overlap").select("line").distinct()


def ip_range_problems(lines: DataFrame) -> DataFrame:
    """Every problem line with its kind: blank, malformed, inverted,
    out_of_range or overlap. One row per distinct (line, problem)."""
    return _problems(range_lines(lines))


def _line_problems(classified: DataFrame) -> DataFrame:
    kinds = classified.select(
        "line",
        F.array_compact(F.array(
            F.when(F.col("blank"), F.lit("blank")),
            F.when(~F.col("blank") & ~F.col("is_range"), F.lit("malformed")),
            F.when(F.col("inverted"), F.lit("inverted")),
            F.when(F.col("out_of_range"), F.lit("out_of_range")),
        )).alias("_kinds"))
    return kinds.select("line", F.explode("_kinds").alias("problem"))


def _problems(classified: DataFrame) -> DataFrame:
    overlaps = _overlapping_lines(classified).withColumn("problem", F.lit("overlap"))
    return _line_problems(classified).unionByName(overlaps)


def ip_ranges(lines: DataFrame) -> DataFrame:
    """Typed ranges (ip_start, ip_end, province) from the range file, unvalidated.

    Blank, comment and truncated lines are dropped; identical lines give one row.
    """
    return (range_lines(lines)
            .where("is_range and not out_of_range")
            .select("ip_start", "ip_end", "province"))


def validated_ip_ranges(lines: DataFrame) -> DataFrame:
    """Typed ranges, after checking that none is inverted, out of bounds or
    overlapping; raises :class:`InvalidRangesError` otherwise.

    The file is classified once into a checkpoint in the work folder; the
    check and the returned ranges both read that snapshot, so the file is
    parsed once and a job sees one consistent version of it.
    """
    workspace(lines.sparkSession)
    classified = range_lines(lines).checkpoint()
    bad = _problems(classified).where(F.col("problem").isin("inverted", "out_of_range", "overlap"))
    sample = bad.limit(5).collect()
    if sample:
        shown = "; ".join(f"{r.problem}: {r.line[:80]}" for r in sample)
        raise InvalidRangesError(f"address range file is invalid ({shown})")
    return (classified.where("is_range and not out_of_range")
            .select("ip_start", "ip_end", "province"))


def coalesce_ranges(ranges: DataFrame, group_bits: int = 20) -> DataFrame:
    """Merge touching ranges of the same province into maximal blocks.

    A range starts a block unless another range of the same province ends
    right before it (an anti-join, no ordering needed). Each range then takes
    the greatest block start at or below its own start: a prefix maximum
    computed per address group of ``2**group_bits`` addresses, plus the carry
    from earlier groups, which is a table of at most ``2**(32-group_bits)``
    rows. Columns: block_start, block_end, province, range_count.
    """
    prev = ranges.select((F.col("ip_end") + 1).alias("ip_start"), "province")
    starts = (ranges.join(prev, ["ip_start", "province"], "left_anti")
              .select("ip_start", F.lit(True).alias("_starts")))
    marked = (ranges.join(starts, "ip_start", "left")
              .withColumn("_group", F.shiftright("ip_start", group_bits))
              .withColumn("_start", F.when(F.col("_starts"), F.col("ip_start"))))
    in_group = Window.partitionBy("_group").orderBy("ip_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = marked.withColumn("_local", F.max("_start").over(in_group))
    carry = (marked.groupBy("_group").agg(F.max("_start").alias("_gmax"))
             .withColumn("_carry", F.max("_gmax").over(
                 Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)))
             .select("_group", "_carry"))
    blocks = (local.join(F.broadcast(carry), "_group", "left")
              .withColumn("block_start", F.coalesce("_local", "_carry")))
    return (blocks.groupBy("block_start", "province")
            .agg(F.max("ip_end").alias("block_end"), F.count("*").alias("range_count"))
            .select("block_start", "block_end", "province", "range_count"))


def usable_updates(lines: DataFrame) -> DataFrame:
    """The ranges (ip_start, ip_end, province) among the lines of a delivery of
    corrections; they may overlap. Lines that are no range, inverted or out of bounds
    are left out (:func:`line_problems` names them)."""
    return range_lines(lines).where("is_range and not out_of_range and not inverted").select("ip_start", "ip_end", "province")


def line_problems(lines: DataFrame) -> DataFrame:
    """Every line that is not usable on its own, with its problem: blank, malformed,
    inverted or out_of_range."""
    return _line_problems(range_lines(lines))


def _winners(parts: pd.DataFrame) -> pd.DataFrame:
    """Paint the ranges of one address group over each other, weakest first, and
    return the stretches of equal colour."""
    base = int(parts["group"].iloc[0]) << OVERLAY_BITS
    parts = parts.sort_values(["is_update", "width", "ip_start", "province"], ascending=[True, False, True, True])
    names = sorted(set(parts["province"]))
    number = {name: i for i, name in enumerate(names)}
    old = np.full(1 << OVERLAY_BITS, -1, np.int32)
    new = old.copy()
    for first, last, province, is_update in zip(parts["first"] - base, parts["last"] - base + 1, parts["province"], parts["is_update"]):
        new[first:last] = number[province]
        if not is_update:
            old[first:last] = number[province]
    edges = np.flatnonzero((old[1:] != old[:-1]) | (new[1:] != new[:-1])) + 1
    starts = np.r_[0, edges]
    ends = np.r_[edges, len(new)] - 1
    held = new[starts] >= 0
    named = np.array([*names, None], object)
    return pd.DataFrame({"ip_start": starts[held] + base, "ip_end": ends[held] + base,
                         "old_province": named[old[starts[held]]], "province": named[new[starts[held]]]})


def overlay_ranges(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Lay overlapping ``updates`` over the disjoint ``current`` ranges (all of them
    ip_start, ip_end, province).

    An address takes the province of the narrowest update that holds it (then the one
    with the greatest start, then the greatest province), else its current one.
    Returns disjoint stretches: ip_start, ip_end, old_province (null where there was
    none) and province.

    The address space is cut into groups of ``2**OVERLAY_BITS`` addresses. A group that no
    update touches is left as it is; in every other group the ranges are painted over
    each other in an array of that size, so memory does not depend on the number of ranges.
    """
    def parts(ranges: DataFrame, is_update: bool) -> DataFrame:
        groups = F.sequence(F.shiftright("ip_start", OVERLAY_BITS), F.shiftright("ip_end", OVERLAY_BITS))
        cut = ranges.select("*", F.explode(groups).alias("group"))
        base = F.shiftleft("group", OVERLAY_BITS)
        return cut.select("group", F.greatest("ip_start", base).alias("first"),
                          F.least("ip_end", base + F.lit((1 << OVERLAY_BITS) - 1)).alias("last"),
                          (F.col("ip_end") - F.col("ip_start")).alias("width"), "ip_start", "province", F.lit(is_update).alias("is_update"))

    changed = parts(updates.distinct(), True)
    touched = F.broadcast(changed.select("group").distinct())  # at most 2**(32 - OVERLAY_BITS) rows
    before = parts(current, False)
    painted = changed.unionAll(before.join(touched, "group", "left_semi")).groupBy("group").applyInPandas(
        _winners, "ip_start long, ip_end long, old_province string, province string")
    untouched = before.join(touched, "group", "left_anti").select(
        F.col("first").alias("ip_start"), F.col("last").alias("ip_end"), F.col("province").alias("old_province"), "province")
    return painted.unionAll(untouched)


def province_entries(lines: DataFrame) -> DataFrame:
    """(province_code, province) pairs of the dictionary, before one name is
    chosen per code. Lines with fewer than two fields or an empty code are
    dropped; fields after the name are ignored."""
    parts = F.split(F.col("line"), " ", -1)
    return (lines.select(parts.alias("_f"))
            .where((F.size("_f") >= 2) & (F.get("_f", 0) != ""))
            .select(F.get("_f", 0).alias("province_code"), F.get("_f", 1).alias("province")))


def province_dim(lines: DataFrame) -> DataFrame:
    """One name per province code; a repeated code keeps its greatest name
    (code-point order), which does not depend on file order."""
    return (province_entries(lines).groupBy("province_code")
            .agg(F.max("province").alias("province")))


def province_conflicts(lines: DataFrame) -> DataFrame:
    """Codes mapped to at least two distinct names: the sorted names and the
    one kept."""
    return (province_entries(lines).groupBy("province_code")
            .agg(F.array_sort(F.collect_set("province")).alias("names"),
                 F.max("province").alias("kept"))
            .where(F.size("names") >= 2))
