"""Take over a running metric store: continue its saved totals from the saved positions.

The saved totals are the first rows of the stream of additions, so the streaming
state starts from them and holds every total from then on; together with the read
positions it lives in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.audit import union_all
from tidemark.operators.enrich import broadcast_if_small, bucket_row_count, locate_by_range, with_ip_num
from tidemark.operators.parse import parse_orders, parse_payments, parse_recharges
from tidemark.operators.payments import with_buckets as payment_buckets
from tidemark.operators.recharges import with_buckets as recharge_buckets, with_flags
from tidemark.plans.metric_store import saved_positions
from tidemark.schemas import IP_RANGES, LOG_TOPICS, METRIC_STORE, ORDER_LOG, PAYMENT_LOG, RECHARGE_LOG
from tidemark.sinks.kv import KV_KEY, ClientStore, table_store
from tidemark.sinks.tables import KeyedTable, VersionedTable, written_once
from tidemark.sources.dims import validated_ip_ranges
from tidemark.sources.tables import read_table
from tidemark.streaming import jobs, metrics

PARSERS = {ORDER_LOG: (parse_orders, ["ip", "product", "money"]),
           PAYMENT_LOG: (parse_payments, ["paid_at", "phone", "money"]),
           RECHARGE_LOG: (parse_recharges, ["log_time", "service", "result_code", "fee"])}
ALL_TOTALS = ["总额", *[f"orderwithAll:{name}" for name, _ in jobs.KPI_FIELDS]]


def _additions(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """What each record adds to which entry: key, field, amount and, for the average of a
    phone, the arrival and month of the payment (``last``)."""
    located = locate_by_range(with_ip_num(records), ranges, bucket_rows=bucket_row_count(ranges))
    rows = payment_buckets(recharge_buckets(with_flags(located)).withColumnRenamed("day", "_day"))
    text, one, no_month = F.lit(""), F.lit(1.0), F.lit(None).cast("string")
    order, payment = F.col("log") == ORDER_LOG, F.col("log") == PAYMENT_LOG
    request = (F.col("log") == RECHARGE_LOG) & F.col("is_request")
    month_key = F.concat(F.col("phone"), F.lit(":"), F.col("month"))
    money = F.col("money").cast("double")
    specs = [(order, F.lit("总额"), text, money, no_month), (order, F.col("product"), text, one, no_month),
             (order, F.lit("城市"), F.col("province"), money, no_month),
             (payment, F.concat(F.lit("test1"), F.col("day")), text, money, no_month),
             (payment, month_key, F.lit("money"), money, no_month), (payment, month_key, F.lit("num"), one, no_month),
             (payment, F.lit("avg"), F.col("phone"), F.lit(0.0), F.col("month"))]
    counts = {"orderSum": one, "Vorder": F.col("ok").cast("double"), "Forder": F.col("failed").cast("double"),
              "money": F.when(F.col("ok"), F.col("fee").cast("double")).otherwise(0.0)}
    for name, amount in counts.items():
        specs += [(request, F.lit(f"orderwithAll:{name}"), text, amount, no_month),
                  (request, F.concat(F.lit("orderwithMin:"), F.col("minute")), F.lit(name), amount, no_month)]
    added = metrics.exploded(rows, specs, ["key", "field", "amount", "month"], ["timestamp", "partition", "offset"])
    return added.select("key", "field", "amount", F.when(F.col("month").isNotNull(), F.struct(
        "timestamp", "partition", "offset", "month")).alias("last"))


def metric_store_takeover_job(spark: SparkSession, root: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None, trigger: dict | None = None,
                              source: DataFrame | None = None,
                              store: KeyedTable | ClientStore | None = None) -> DataFrame:
    """Continue the totals of the metric store with the records that come after the saved
    positions, and keep the store current.

    Totals and positions are taken once, at the first start. ``source`` is a stream of
    envelope rows of all three topics that delivers each record once, ``store`` the store to
    write to; by default the logs of the data folder and a table in the run folder. A
    phone's average is that of the month of its last new payment; phones without one keep
    their stored average. Rejected records are quarantined
    (:func:`tidemark.streaming.jobs.read_quarantine`)."""
    run = jobs._run(spark, "takeover", run_dir)
    ranges = validated_ip_ranges(read_table(spark, root, IP_RANGES))
    positions = broadcast_if_small(written_once(VersionedTable(spark, run.table("start_positions")), saved_positions(spark, root)))
    zeros = spark.createDataFrame([(key, "", 0.0) for key in ALL_TOTALS], "key string, field string, amount double")
    totals = VersionedTable(spark, run.table("saved_totals"))
    written_once(totals, read_table(spark, root, METRIC_STORE).select(*KV_KEY, F.col("value").alias("amount"))
                 .dropDuplicates(KV_KEY).unionAll(zeros))

    parsed = []
    for log, (parse, columns) in PARSERS.items():
        stream = (jobs.log_stream(spark, root, log, max_files_per_trigger) if source is None
                  else source.where(F.col("topic") == LOG_TOPICS[log]))
        new = (stream.join(positions, ["topic", "partition"], "left")
               .where(F.col("until_offset").isNull() | (F.col("offset") >= F.col("until_offset"))).drop("until_offset"))
        wanted = {c: F.col(c) if c in columns else F.lit(None).cast("bigint" if c in ("money", "fee") else "string")
                  for _, names in PARSERS.values() for c in names}
        parsed.append(parse(new).select("topic", "partition", "offset", "timestamp", "value", "reject_reason",
                                        F.lit(log).alias("log"), *[column.alias(c) for c, column in wanted.items()]))
    records = jobs.RecordStream(spark, union_all(parsed), run, ["log", *wanted], trigger, source is not None)
    added = _additions(records.valid(), ranges)
    saved = totals.stream().withColumn("last", F.lit(None).cast(added.schema["last"].dataType))
    entries = saved.unionByName(added).groupBy(*KV_KEY).agg(F.sum("amount").alias("value"), F.max("last").alias("last"))
    store = store or table_store(spark, run.table("kv"))

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        plain = b.where("last is null").select(*KV_KEY, "value")
        months = b.where("last is null and field in ('money', 'num')").groupBy(F.col("key").alias("_month")).agg(
            (F.max(F.when(F.col("field") == "money", F.col("value")))
             / F.nullif(F.max(F.when(F.col("field") == "num", F.col("value"))), F.lit(0.0))).alias("value"))
        phones = b.where("last is not null").select(*KV_KEY, F.concat("field", F.lit(":"), "last.month").alias("_month"))
        averages = phones.join(months, "_month").where("value is not null")  # a month without news keeps its average
        store.upsert(plain.unionAll(averages.select(*KV_KEY, "value")), batch_id)
        b.unpersist()

    jobs.wait([records.query, jobs.start(entries, run, "metrics", write, trigger=trigger)])
    return store.read(jobs.KV_DOUBLE)
