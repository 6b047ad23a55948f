"""Payment metrics: takings per day, totals and means per phone and month,
each phone's current mean, lateness, approximate distinct phones and amount
quantiles, and a takings forecast.

Day and month are text prefixes of the payment date (10 and 7 characters);
they are labels, never parsed, so a late record always lands in its own bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import prefix
from tidemark.operators.parse import valid

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def with_buckets(payments: DataFrame) -> DataFrame:
    """Add ``day`` (first 10 characters of paid_at) and ``month`` (first 7)."""
    return payments.withColumns({"day": prefix("paid_at", 10), "month": prefix("paid_at", 7)})


def bucketed(parsed: DataFrame, *columns: str) -> DataFrame:
    """Distinct valid payments with day and month and the requested columns."""
    return with_buckets(valid(parsed, "paid_at", *columns))


def daily_total(parsed: DataFrame) -> DataFrame:
    """Takings per day label."""
    return (bucketed(parsed, "money").groupBy("day")
            .agg(F.sum("money").alias("total_money")))


def phone_month_totals(parsed: DataFrame) -> DataFrame:
    """Money and number of payments per phone and month."""
    return (bucketed(parsed, "phone", "money").groupBy("phone", "month")
            .agg(F.sum("money").alias("total_money"), F.count("*").alias("payment_count")))


def phone_month_avg(parsed: DataFrame) -> DataFrame:
    """Mean payment per phone and month, unrounded."""
    return phone_month_totals(parsed).select(
        "phone", "month", (F.col("total_money") / F.col("payment_count")).alias("avg_money"))


def channel_daily_totals(parsed: DataFrame, label: str = "UNKNOWN") -> DataFrame:
    """Takings and payment count per payment channel and day; payments without
    a channel are counted under ``label``."""
    p = bucketed(parsed, "channel", "money").withColumn(
        "channel", F.coalesce(F.col("channel"), F.lit(label)))
    return (p.groupBy("channel", "day")
            .agg(F.sum("money").alias("total_money"), F.count("*").alias("payment_count")))


def takings_as_of(parsed: DataFrame) -> DataFrame:
    """Per payment day and arrival day: the money that arrived on it, and the money
    and number of payments known at its end. Payments are added up per pair of days
    before the running totals, so those see few rows."""
    pairs = (bucketed(parsed, "timestamp", "money").groupBy("day", F.to_date("timestamp").alias("arrival_day"))
             .agg(F.sum("money").alias("added_money"), F.count("*").alias("_added")))
    so_far = Window.partitionBy("day").orderBy("arrival_day")
    return pairs.select("day", "arrival_day", "added_money",
                        F.sum("added_money").over(so_far).alias("known_money"),
                        F.sum("_added").over(so_far).alias("known_count"))


def arrival() -> F.Column:
    """Arrival order of a record: (timestamp, partition, offset)."""
    return F.struct("timestamp", "partition", "offset")


def phone_month_stats(payments: DataFrame) -> DataFrame:
    """Per (phone, month): total, count and the latest arrival."""
    return (payments.groupBy("phone", "month")
            .agg(F.sum("money").alias("total_money"), F.count("*").alias("payment_count"),
                 F.max(arrival()).alias("last_arrival")))


def current_avg_from_stats(stats: DataFrame) -> DataFrame:
    """Per phone, the mean of the month holding its latest arrival."""
    return (stats.groupBy("phone")
            .agg(F.max_by(F.struct(F.col("month"),
                                   (F.col("total_money") / F.col("payment_count")).alias("avg")),
                           F.col("last_arrival")).alias("_cur"))
            .select("phone", F.col("_cur.month").alias("month"),
                    F.col("_cur.avg").alias("avg_money")))


def current_avg(parsed: DataFrame) -> DataFrame:
    """Per phone, the mean payment of the month of its last-arrived payment,
    even when that month is older than another of its months."""
    stats = phone_month_stats(bucketed(parsed, "phone", "money", "timestamp"))
    return current_avg_from_stats(stats)


def late_arrivals(parsed: DataFrame) -> DataFrame:
    """Per payment day: payments, those that arrived on a later calendar day,
    and the greatest lateness in days. Days that are not real dates are skipped."""
    p = bucketed(parsed, "timestamp")
    p = p.where(F.col("day").rlike(DATE_PATTERN)).withColumn(
        "_day", F.try_to_date("day", "yyyy-MM-dd")).where(F.col("_day").isNotNull())
    late_days = F.datediff(F.to_date("timestamp"), F.col("_day"))
    return p.groupBy("day").agg(
        F.count("*").alias("payment_count"),
        F.count_if(late_days > 0).alias("late_count"),
        F.max(F.when(late_days > 0, late_days)).cast("int").alias("max_late_days"))


def distinct_phones_by_month(parsed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct paying phones per month (HyperLogLog++); copies do
    not change distinct counts, so records are not de-duplicated. ``rsd`` 0.005
    puts 2% at four standard errors or more."""
    p = with_buckets(parsed.where(F.col("reject_reason").isNull()).select("paid_at", "phone"))
    return p.groupBy("month").agg(F.approx_count_distinct("phone", rsd).alias("approx_phones"))


def amount_quantiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile payment per month; each is
    an amount that occurs, with rank error at most n / accuracy."""
    q = F.percentile_approx("money", [0.5, 0.9, 0.99], accuracy)
    return (bucketed(parsed, "money").groupBy("month").agg(q.alias("_q"))
            .select("month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def takings_forecast(parsed: DataFrame, horizon: int = 7, half_life_weeks: float = 4) -> DataFrame:
    """Forecast takings for the ``horizon`` days after the last payment day.

    A day's forecast is the current level of daily takings times its weekday's
    share. The level is the mean over the whole history in which a day counts
    half as much for every ``half_life_weeks`` of age; a weekday's share is its
    mean takings over those of all days (1.0 for a weekday without history).
    Days without payments count as 0; only dates of the form yyyy-MM-dd are used.
    Columns: day, weekday, forecast_money, history_days.
    """
    daily = (daily_total(parsed).where(F.col("day").rlike(DATE_PATTERN))
             .withColumn("_d", F.try_to_date("day", "yyyy-MM-dd")).where(F.col("_d").isNotNull()))
    days = daily.agg(F.min("_d").alias("_first"), F.max("_d").alias("_last")).select(
        F.explode(F.sequence("_first", "_last")).alias("_d"), "_last")
    hist = (days.join(daily.select("_d", "total_money"), "_d", "left")
            .withColumn("total_money", F.coalesce("total_money", F.lit(0)))
            .withColumn("_weight", F.pow(F.lit(0.5), F.datediff("_last", "_d") / (7 * half_life_weeks))))
    by_weekday = hist.groupBy(F.dayofweek("_d").alias("weekday")).agg(
        F.avg("total_money").alias("_mean"), F.count("*").alias("history_days"))
    level = hist.agg(F.max("_last").alias("_last"), F.avg("total_money").alias("_all"),
                     (F.sum(F.col("_weight") * F.col("total_money")) / F.sum("_weight")).alias("_level"))
    ahead = level.select(F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("_d"),
                         "_all", "_level").withColumn("weekday", F.dayofweek("_d"))
    share = F.when(F.col("_all") > 0, F.col("_mean") / F.col("_all"))
    return (ahead.join(F.broadcast(by_weekday), "weekday", "left")
            .select(F.date_format("_d", "yyyy-MM-dd").alias("day"), "weekday",
                    (F.col("_level") * F.coalesce(share, F.lit(1.0))).alias("forecast_money"),
                    F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days")))


SCORES = {"recency_score": "last_day", "frequency_score": "payment_count", "money_score": "total_money"}


def phone_segments(parsed: DataFrame, levels: int = 5) -> DataFrame:
    """Per phone: last payment day, number of payments and money, each scored from 1 to
    ``levels`` against all phones.

    A score is 1 plus the whole part of ``levels * b / n``, where b of the n phones have a
    smaller value. Phones are counted per value first, and values are numbered in two
    steps: inside ranges of values, and then by the size of all earlier ranges. So no
    task sorts every phone, and equal values share a score.
    """
    phones = bucketed(parsed, "phone", "money").groupBy("phone").agg(
        F.max("day").alias("last_day"), F.count("*").alias("payment_count"), F.sum("money").alias("total_money")).checkpoint()
    total = phones.count()
    out = phones
    for score, column in SCORES.items():
        values = phones.groupBy(column).agg(F.count("*").alias("_n")).repartitionByRange(column).sortWithinPartitions(column)
        values = values.withColumn("_part", F.spark_partition_id()).checkpoint()
        sizes = values.groupBy("_part").agg(F.sum("_n").alias("_size"))
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
        sizes = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_earlier"))
        inside = Window.partitionBy("_part").orderBy(column)
        below = F.col("_earlier") + F.sum("_n").over(inside) - F.col("_n")
        scored = values.join(F.broadcast(sizes), "_part").select(
            column, (F.floor(F.lit(levels) * below / F.lit(max(total, 1)).cast("decimal(20,0)")) + 1).cast("int").alias(score))
        out = out.join(scored, column)
    return out.select("phone", *SCORES.values(), *SCORES)
