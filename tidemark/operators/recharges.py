"""Recharge (mobile top-up) metrics.

A record is a *request* when its service is exactly ``sendRechargeReq``; a
request is ``ok`` with result code ``0000`` and ``failed`` otherwise. Money
counts only for successful requests. Day, hour and minute are the first 8, 10
and 12 characters of the log time, used as labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import prefix
from tidemark.operators.enrich import locate_by_code
from tidemark.operators.parse import RECHARGE_FIELDS, valid
from tidemark.schemas import RECHARGE_REQUEST, RECHARGE_SUCCESS

GRAINS = {"day": 8, "hour": 10, "minute": 12}


def with_buckets(records: DataFrame) -> DataFrame:
    """Add ``day``, ``hour`` and ``minute`` labels from the log time prefix."""
    return records.withColumns({g: prefix("log_time", n) for g, n in GRAINS.items()})


def with_flags(records: DataFrame) -> DataFrame:
    """Add ``is_request``, ``ok`` and ``failed``; all false for other services."""
    is_request = F.coalesce(F.col("service") == RECHARGE_REQUEST, F.lit(False))
    ok = is_request & F.coalesce(F.col("result_code") == RECHARGE_SUCCESS, F.lit(False))
    return records.withColumns({"is_request": is_request, "ok": ok,
                                "failed": is_request & ~ok})


def requests_only(records: DataFrame) -> DataFrame:
    """Only the recharge requests among the records."""
    return records.where(F.col("service") == RECHARGE_REQUEST)


def prepared(parsed: DataFrame, *columns: str, where: Column | None = None) -> DataFrame:
    """Distinct valid records with flags and buckets; ``where`` is a row-level
    filter applied before de-duplication."""
    needed = list(dict.fromkeys(["log_time", "service", "result_code", *columns]))
    return with_buckets(with_flags(valid(parsed, *needed, where=where)))


def is_request() -> Column:
    """The row-level test for a recharge request."""
    return F.col("service") == RECHARGE_REQUEST


def is_ok() -> Column:
    """The row-level test for a successful recharge request."""
    return is_request() & (F.col("result_code") == RECHARGE_SUCCESS)


def kpi_columns() -> list[Column]:
    """Request, success and failure counts and successful money."""
    return [F.count("*").alias("order_count"),
            F.count_if("ok").alias("success_count"),
            F.count_if("failed").alias("fail_count"),
            F.coalesce(F.sum(F.when(F.col("ok"), F.col("fee"))), F.lit(0))
            .cast("bigint").alias("success_money")]


def kpis(parsed: DataFrame, grain: str | None = None, *by: str) -> DataFrame:
    """Counters over all time (``grain`` None) or per day, hour or minute, and per value of
    the columns ``by``."""
    reqs = prepared(parsed, "fee", *by, where=is_request())
    if grain is None:
        return reqs.groupBy(*by).agg(*kpi_columns())
    return reqs.groupBy(grain, *by).agg(*kpi_columns())


def hourly_success(parsed: DataFrame) -> DataFrame:
    """Money and count of successful requests per hour; hours without a
    success have no row."""
    return (prepared(parsed, "fee", where=is_ok()).groupBy("hour")
            .agg(F.sum("fee").alias("success_money"), F.count("*").alias("success_count")))


def located(parsed: DataFrame, provinces: DataFrame, *columns: str,
            where: Column | None = None) -> DataFrame:
    """Distinct valid records with flags, buckets and their province."""
    return locate_by_code(prepared(parsed, "province_code", *columns, where=where), provinces)


def province_failures(parsed: DataFrame, provinces: DataFrame, grain: str = "day") -> DataFrame:
    """Failed requests per province and day (or hour); every day counts."""
    failed = is_request() & ~F.coalesce(is_ok(), F.lit(False))
    return (located(parsed, provinces, where=failed).groupBy("province", grain)
            .agg(F.count("*").alias("fail_count")))


def province_minute_kpis(parsed: DataFrame, provinces: DataFrame) -> DataFrame:
    """Request counters per province and minute."""
    reqs = located(parsed, provinces, "fee", where=is_request())
    return reqs.groupBy("province", "minute").agg(*kpi_columns())


def province_daily_volume(parsed: DataFrame, provinces: DataFrame) -> DataFrame:
    """Valid records of every service, and successes, per province and day."""
    return (located(parsed, provinces).groupBy("province", "day")
            .agg(F.count("*").alias("record_count"), F.count_if("ok").alias("success_count")))


def top_by_success_rate(volume: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` province-days with the highest success rate; ties by province
    then day."""
    rate = (F.col("success_count") / F.col("record_count")).alias("success_rate")
    return (volume.select("province", "day", rate)
            .orderBy(F.desc("success_rate"), "province", "day").limit(n))


def top_by_volume(parsed: DataFrame, provinces: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` provinces with most requests and their success percentage,
    rounded half-up to one decimal with integer arithmetic."""
    reqs = located(parsed, provinces, where=is_request())
    per = reqs.groupBy("province").agg(F.count("*").alias("order_count"),
                                       F.count_if("ok").alias("_s"))
    s, n_ = F.col("_s"), F.col("order_count")
    pct = (F.floor((F.lit(2000) * s + n_) / (F.lit(2) * n_)) / 10).cast("double")
    return (per.select("province", "order_count", pct.alias("success_pct"))
            .orderBy(F.desc("order_count"), "province").limit(n))


def kpi_reconciliation(parsed: DataFrame) -> DataFrame:
    """Per day: requests, the sum of that day's minute counters, successes plus
    failures, and whether both sums equal the requests."""
    reqs = prepared(parsed, "fee", where=is_request())
    both = reqs.groupingSets([["day"], ["minute"]], "day", "minute").agg(
        F.grouping("day").alias("_by_minute"), *kpi_columns())  # one pass over the log for both levels
    by_minute = F.col("_by_minute") == 1
    out = both.groupBy(F.when(by_minute, prefix("minute", 8)).otherwise(F.col("day")).alias("day")).agg(
        F.sum(F.when(~by_minute, F.col("order_count"))).alias("order_count"),
        F.coalesce(F.sum(F.when(by_minute, F.col("order_count"))), F.lit(0)).alias("minute_order_sum"),
        F.sum(F.when(~by_minute, F.col("success_count") + F.col("fail_count"))).alias("outcome_sum"))
    return out.withColumn("balanced", (F.col("minute_order_sum") == F.col("order_count"))
                          & (F.col("outcome_sum") == F.col("order_count")))


def failure_anomalies(parsed: DataFrame, provinces: DataFrame, z_threshold: float = 3.0,
                      min_requests: int = 5) -> DataFrame:
    """Province-hours whose failure rate is abnormal against the province's
    learned baseline.

    The baseline is the province's failure rate over all its requests. An
    hour's failure count is compared with the binomial expectation
    n * p and standard deviation sqrt(n p (1 - p)); hours with at least
    ``min_requests`` requests and a z-score above ``z_threshold`` are flagged.
    Every province-hour with requests is returned, with the flag.
    """
    reqs = located(parsed, provinces, where=is_request())
    hourly = reqs.groupBy("province", "hour").agg(
        F.count("*").alias("requests"), F.count_if("failed").alias("failures"))
    base = hourly.groupBy("province").agg(
        (F.sum("failures") / F.sum("requests")).alias("baseline_rate"))
    n, f, p = F.col("requests"), F.col("failures"), F.col("baseline_rate")
    sd = F.sqrt(n * p * (F.lit(1.0) - p))
    z = F.when(sd > 0, (f - n * p) / sd).otherwise(F.lit(0.0))
    return (hourly.join(base, "province")
            .select("province", "hour", "requests", "failures",
                    (f / n).alias("failure_rate"), "baseline_rate", z.alias("z_score"),
                    ((n >= min_requests) & (z > z_threshold)).alias("is_anomaly")))


def typed_requests(parsed: DataFrame) -> DataFrame:
    """Distinct valid request records with their typed columns."""
    return valid(parsed, *RECHARGE_FIELDS, where=is_request()).select(
        "topic", "partition", "offset", *RECHARGE_FIELDS)


def turns(requests: DataFrame) -> DataFrame:
    """The failed requests, and the successes that may end a run of them: those that do not
    follow another success of the same province and day.

    Requests are taken in the order of log time, then arrival. ``run`` is the number of
    successes of the province and day so far."""
    inside = Window.partitionBy("province", "day").orderBy("log_time", "timestamp", "topic", "partition", "offset")
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (requests.withColumns({"run": F.count_if("ok").over(so_far), "_after_success": F.lag("ok", 1, False).over(inside)})
            .where(~(F.col("ok") & F.col("_after_success"))).select("province", "day", "run", "ok", "log_time", "fee"))


def outages(parsed: DataFrame, provinces: DataFrame, least_failures: int = 5) -> DataFrame:
    """Unbroken runs of at least ``least_failures`` failed requests per province.

    A run ends with the province's next successful request (``recovered_at``, null if
    there is none). Successes are numbered in two steps: inside days, and then by what
    earlier days hold, so a province with a large share of all requests is spread over
    several tasks. Failures with the same number are a run, and the next number is the
    success that ended it. Only the requests around failures are kept after the first step.
    """
    reqs = located(parsed, provinces, "timestamp", "fee", where=is_request())
    found = turns(reqs).checkpoint()
    before = Window.partitionBy("province").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = found.groupBy("province", "day").agg(F.max("run").alias("_successes")).select(
        "province", "day", F.coalesce(F.sum("_successes").over(before), F.lit(0)).alias("_earlier"))
    numbered = found.join(days, ["province", "day"]).withColumn("run", F.col("run") + F.col("_earlier"))
    long = numbered.where(~F.col("ok")).groupBy("province", "run").agg(
        F.min("log_time").alias("started_at"), F.max("log_time").alias("ended_at"), F.count("*").alias("failed_count"),
        F.sum("fee").alias("failed_money")).where(F.col("failed_count") >= least_failures)
    ends = numbered.where("ok").select("province", (F.col("run") - 1).alias("run"), F.col("log_time").alias("recovered_at"))
    return long.join(ends, ["province", "run"], "left").select(
        "province", F.row_number().over(Window.partitionBy("province").orderBy("run")).cast("bigint").alias("outage_no"),
        "started_at", "ended_at", "failed_count", "failed_money", "recovered_at")
