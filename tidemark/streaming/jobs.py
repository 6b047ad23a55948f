"""The long-running jobs, as Structured Streaming queries.

Every job reads its topic from the earliest position with a cap per
micro-batch, keeps its state and read positions in checkpoints, and writes
absolute values to its sinks from ``foreachBatch``, so a replayed batch
changes nothing. The key-value jobs land each record once (a
:class:`RecordStream`, which is also the quarantine of rejected records) and
run their metric queries on that stream.

Each ``*_job``/``stream_*`` function runs the query over everything available
(``trigger(availableNow=True)`` by default) and returns the sink contents;
with ``trigger={"processingTime": "3 seconds"}`` it keeps running until its
queries are stopped, and the same ``run_dir`` resumes a stopped run.

The key-value jobs also take a ``source``, a stream of envelope rows that
delivers each record once (such as
:func:`tidemark.sources.topics.kafka_topic_stream`), in place of the log in the
data folder, and a ``store`` (such as :class:`tidemark.sinks.kv.ClientStore`) in
place of a table in the run folder. With a source no record keys are kept in state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.audit import group_of, union_all
from tidemark.operators.enrich import (broadcast_if_small, bucket_row_count, locate_by_code,
                                       locate_by_range, with_ip_num)
from tidemark.operators.parse import parse_orders, parse_payments, parse_recharges
from tidemark.operators.recharges import (kpi_columns, requests_only, top_by_success_rate,
                                          with_buckets as recharge_buckets, with_flags)
from tidemark.schemas import (CONSUMER_OFFSETS, IP_RANGES, ORDER_LOG, ORDER_TOPIC,
                              PAYMENT_LOG, PROVINCE_CODES, RECHARGE_LOG, RECORD_KEY,
                              TOPIC_GROUPS)
from tidemark.session import fresh_dir
from tidemark.sinks.kv import ClientStore, entries, table_store
from tidemark.sinks.tables import KeyedTable, VersionedTable, has_table, written_once
from tidemark.sources.dims import province_dim, validated_ip_ranges
from tidemark.sources.tables import read_table, table_path
from tidemark.sources.topics import file_topic_stream
from tidemark.streaming import metrics

AVAILABLE_NOW = {"availableNow": True}
# Files read per micro-batch from a topic folder; with files of bounded size
# (see tidemark.sources.topics.write_topic_files) this caps records per batch.
FILES_PER_TRIGGER = 64
RECORDS_PER_TRIGGER = 16_000_000
# Bytes of each log, and of landed records, that a micro-batch reads. Its tasks sort what they
# read, so this and the length of landed files bound their memory, however long the log is.
BYTES_PER_TRIGGER = 128 << 20
LANDED_RECORDS_PER_FILE = 500_000
POSITIONS = "topic string, partition int, until_offset bigint"
KV_BIGINT = "key string, field string, value bigint"
KV_DOUBLE = "key string, field string, value double"
CURRENT_AVG = "phone string, month string, avg_money double, last_arrival struct<timestamp:timestamp_ntz,partition:int,offset:bigint>"


class StreamRun:
    """The folder of one job run: checkpoints, sink tables and quarantine."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def checkpoint(self, name: str) -> str:
        return f"{self.path}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.path}/tables/{name}"


def _run(spark: SparkSession, name: str, run_dir: str | None) -> StreamRun:
    return StreamRun(spark, run_dir or fresh_dir(spark, name))


def log_stream(spark: SparkSession, root: str, log: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log of the data folder read as a stream of envelope rows: so many files in a
    micro-batch or, by default, files of ``BYTES_PER_TRIGGER`` bytes."""
    path = table_path(root, log)
    if max_files_per_trigger is None:
        return file_topic_stream(spark, path, max_bytes_per_trigger=BYTES_PER_TRIGGER)
    return file_topic_stream(spark, path, max_files_per_trigger)


def load_once(df: DataFrame) -> DataFrame:
    """Snapshot a dimension when a job starts: written to the checkpoint
    folder once, so every micro-batch joins the same rows and a lost executor
    re-reads the snapshot rather than the source."""
    return df.checkpoint(eager=True)


def start(df: DataFrame, run: StreamRun, name: str, batch_writer=None, mode: str = "update",
          trigger: dict | None = None, sink_path: str | None = None,
          max_records_per_file: int = 0) -> StreamingQuery:
    """Start a query with the run's checkpoint and the given sink."""
    writer = (df.writeStream.queryName(f"{name}-{run.path.rsplit('-', 1)[-1]}")
              .outputMode(mode).option("checkpointLocation", run.checkpoint(name))
              .trigger(**(trigger or AVAILABLE_NOW)))
    if batch_writer is not None:
        writer = writer.foreachBatch(batch_writer)
    else:
        writer = (writer.format("parquet").option("path", sink_path)
                  .option("maxRecordsPerFile", max_records_per_file))
    return writer.start()


def wait(queries: list[StreamingQuery]) -> None:
    """Block until every query ends; raises if one failed."""
    for q in queries:
        q.awaitTermination()


def wait_for_data(query: StreamingQuery, trigger: dict | None) -> None:
    """Block until ``query`` has written something for its readers: all there
    is when it stops by itself, else its first committed batch."""
    if trigger is None or trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        return
    while not any(p["numInputRows"] for p in query.recentProgress):
        if query.awaitTermination(0.2):
            break


class RecordStream:
    """Each record of a topic, once, landed by one query for several readers.

    The landing query parses the topic, de-duplicates records by position
    and appends them (typed columns, reject reason, and the text of rejected
    records only) to a parquet sink, which commits exactly once per batch.
    Every metric query of the job then reads that sink as a stream: the topic
    is read and parsed once, record keys are held in one state store, and
    rejected records are quarantined in the same table. A topic that delivers
    each record once (``distinct``) needs no de-duplication and no state.
    """

    def __init__(self, spark: SparkSession, parsed: DataFrame, run: StreamRun,
                 columns: list[str], trigger: dict | None, distinct: bool = False):
        rejected = F.col("reject_reason").isNotNull()
        recs = parsed.select(*RECORD_KEY, "timestamp", "reject_reason",
                             F.when(rejected, F.col("value")).alias("value"), *columns)
        if not distinct:
            recs = metrics.deduplicated(recs)
        self.spark, self.path, self.schema = spark, run.table("records"), recs.schema
        self.query = start(recs, run, "records", mode="append", trigger=trigger,
                           sink_path=self.path, max_records_per_file=LANDED_RECORDS_PER_FILE)
        wait_for_data(self.query, trigger)

    def landed(self) -> DataFrame:
        """A stream of the landed records. Many landing batches may wait when
        a reader starts, so its own batches are capped too."""
        return (self.spark.readStream.schema(self.schema)
                .option("maxBytesPerTrigger", BYTES_PER_TRIGGER).parquet(self.path))

    def valid(self) -> DataFrame:
        """A stream of the landed valid records."""
        return self.landed().where(F.col("reject_reason").isNull()).drop("value")


def preview_query(records: RecordStream, run: StreamRun, trigger: dict | None) -> StreamingQuery:
    """Keep the first ten valid orders (by partition and offset) of each
    batch, in folders named by batch id that a replay overwrites."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.orderBy("partition", "offset").limit(10).select("partition", "offset", "ip", "money")
         .write.mode("overwrite").parquet(f"{run.table('preview')}/batch_id={batch_id}"))
    return start(records.valid(), run, "preview", write, "append", trigger)


def zero_totals(run: StreamRun, name: str, table: KeyedTable | ClientStore, rows: list[tuple],
                schema: str) -> None:
    """Before query ``name`` starts for the first time, set its totals to 0, so they
    exist when no record is valid. The version is below that of every batch."""
    begun = VersionedTable(run.spark, run.table(f"{name}-begun"))
    if begun.latest() is None:
        zeros = run.spark.createDataFrame(rows, schema)
        table.upsert(zeros, -1)
        begun.replace(zeros)


def upsert_into(table: KeyedTable):
    """A batch writer setting the batch's rows, versioned by batch id."""
    return lambda batch, batch_id: table.upsert(batch, batch_id)


def read_quarantine(spark: SparkSession, run_dir: str) -> DataFrame:
    """The rejected records a key-value job has landed, with their reason."""
    records = spark.read.parquet(StreamRun(spark, run_dir).table("records"))
    return (records.where(F.col("reject_reason").isNotNull())
            .select(*RECORD_KEY, "timestamp", "value", "reject_reason"))


def _revenue_query(spark: SparkSession, root: str, stream: DataFrame, run: StreamRun, trigger: dict | None) -> DataFrame:
    """Keep revenue per province of an order stream current and return its table."""
    ranges = validated_ip_ranges(read_table(spark, root, IP_RANGES))  # a snapshot already
    records = RecordStream(spark, parse_orders(stream), run, ["ip", "money"], trigger)
    located = locate_by_range(with_ip_num(records.valid()), ranges, bucket_rows=bucket_row_count(ranges))
    revenue = located.groupBy("province").agg(F.sum("money").alias("revenue"))
    table = KeyedTable(spark, run.table("revenue"), ["province"])
    wait([records.query, start(revenue, run, "revenue", upsert_into(table), trigger=trigger)])
    return table.read("province string, revenue bigint")


def _order_kv_job(spark, root, name, specs, run_dir, max_files_per_trigger, trigger,
                  columns, total_key, source, store, preview=False) -> DataFrame:
    run = _run(spark, name, run_dir)
    ranges = validated_ip_ranges(read_table(spark, root, IP_RANGES))
    parsed = parse_orders(source or log_stream(spark, root, ORDER_LOG, max_files_per_trigger))
    records = RecordStream(spark, parsed, run, ["ip", "money", *columns], trigger, source is not None)
    located = locate_by_range(with_ip_num(records.valid()), ranges,
                              bucket_rows=bucket_row_count(ranges))
    store = store or table_store(spark, run.table("kv"))
    zero_totals(run, "metrics", store, [(total_key, "", 0)], KV_BIGINT)
    totals = metrics.order_entries(located, specs())
    queries = [start(totals, run, "metrics", upsert_into(store), trigger=trigger)]
    if preview:
        queries.append(preview_query(records, run, trigger))
    wait([records.query, *queries])
    return store.read(KV_BIGINT)


def order_metrics_stream_job(spark: SparkSession, root: str, run_dir: str | None = None,
                             max_files_per_trigger: int | None = None, trigger: dict | None = None,
                             source: DataFrame | None = None,
                             store: KeyedTable | ClientStore | None = None) -> DataFrame:
    """Revenue (key ``总额``), orders per product (key = product) and revenue
    per buyer province (hash ``城市``), kept current in the key-value store.
    The address ranges are loaded once at start."""
    def specs():
        one = F.lit(1).cast("bigint")
        return [(F.lit("总额"), F.lit(""), F.col("money")),
                (F.col("product"), F.lit(""), one),
                (F.lit("城市"), F.col("province"), F.col("money"))]
    return _order_kv_job(spark, root, "order-metrics", specs, run_dir, max_files_per_trigger,
                         trigger, ["product"], "总额", source, store)


def order_exam_stream_job(spark: SparkSession, root: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None,
                          source: DataFrame | None = None,
                          store: KeyedTable | ClientStore | None = None) -> DataFrame:
    """Revenue (``Exam1``), orders per category (hash ``Exam2``) and revenue
    per province (hash ``Exam3``); also keeps the first ten orders of each
    batch as a preview."""
    def specs():
        one = F.lit(1).cast("bigint")
        return [(F.lit("Exam1"), F.lit(""), F.col("money")),
                (F.lit("Exam2"), F.col("category"), one),
                (F.lit("Exam3"), F.col("province"), F.col("money"))]
    return _order_kv_job(spark, root, "order-exam", specs, run_dir, max_files_per_trigger,
                         trigger, ["category"], "Exam1", source, store, preview=True)


def payment_metrics_stream_job(spark: SparkSession, root: str, run_dir: str | None = None,
                               max_files_per_trigger: int | None = None,
                               trigger: dict | None = None,
                               source: DataFrame | None = None,
                               store: KeyedTable | ClientStore | None = None) -> DataFrame:
    """Daily takings (key ``test1<day>``), per phone and month the money and
    count (hash ``<phone>:<month>``), and each phone's current average (hash
    ``avg``), kept in the key-value store. Late records update their own
    buckets."""
    run = _run(spark, "payment-metrics", run_dir)
    parsed = parse_payments(source or log_stream(spark, root, PAYMENT_LOG, max_files_per_trigger))
    records = RecordStream(spark, parsed, run, ["paid_at", "phone", "money"], trigger, source is not None)
    stats = metrics.payment_stats(records.valid())
    store = store or table_store(spark, run.table("kv"))

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        store.upsert(metrics.payment_entries(b, "double"), batch_id)
        b.unpersist()

    wait([records.query, start(stats, run, "metrics", write, trigger=trigger)])
    return store.read(KV_DOUBLE)


KPI_FIELDS = [("orderSum", "order_count"), ("Vorder", "success_count"),
              ("Forder", "fail_count"), ("money", "success_money")]


def _kpi_entries(df: DataFrame, key, field_prefix_key: bool) -> DataFrame:
    """Unpivot the four counters of each row into key-value entries."""
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("n"), F.col(c).alias("v"))
                                for name, c in KPI_FIELDS])).alias("_p")
    rows = df.select(key.alias("_key"), pairs)
    if field_prefix_key:
        return entries(rows, F.concat(F.col("_key"), F.col("_p.n")), F.lit(""), F.col("_p.v"))
    return entries(rows, F.col("_key"), F.col("_p.n"), F.col("_p.v"))


def recharge_metrics_stream_job(spark: SparkSession, root: str, run_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                trigger: dict | None = None,
                                source: DataFrame | None = None,
                                store: KeyedTable | ClientStore | None = None) -> DataFrame:
    """All-time counters (keys ``orderwithAll:<field>``) and per-minute
    counters (hashes ``orderwithMin:<minute>``) in the key-value store; every
    batch also upserts the hourly success, province-day failure and
    province-day volume tables, and a second query replaces the top-ten
    success-rate table each batch."""
    run = _run(spark, "recharge-metrics", run_dir)
    provinces = load_once(province_dim(read_table(spark, root, PROVINCE_CODES)))
    parsed = parse_recharges(source or log_stream(spark, root, RECHARGE_LOG, max_files_per_trigger))
    records = RecordStream(spark, parsed, run,
                           ["log_time", "service", "result_code", "province_code", "fee"],
                           trigger, source is not None)
    stats = metrics.recharge_stats(locate_by_code(records.valid(), provinces))
    store = store or table_store(spark, run.table("kv"))
    zero_totals(run, "metrics", store, [(f"orderwithAll:{name}", "", 0) for name, _ in KPI_FIELDS], KV_BIGINT)
    hourly = KeyedTable(spark, run.table("hourly_success"), ["hour"])
    failures = KeyedTable(spark, run.table("province_daily_failures"), ["province", "day"])
    volume = KeyedTable(spark, run.table("province_daily_volume"), ["province", "day"])
    top10 = VersionedTable(spark, run.table("top10_by_success_rate"))

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        grain = F.col("grain")
        kv = (_kpi_entries(b.where(grain == "all"), F.lit("orderwithAll:"), True)
              .unionByName(_kpi_entries(b.where(grain == "minute"),
                                        F.concat(F.lit("orderwithMin:"), F.col("k1")), False)))
        store.upsert(kv, batch_id)
        hourly.upsert(b.where(grain == "hour").select(
            F.col("k1").alias("hour"), "success_money", "success_count",
            F.localtimestamp().alias("updated_at")), batch_id)
        failures.upsert(b.where(grain == "fail_pd").select(
            F.col("k1").alias("province"), F.col("k2").alias("day"), "fail_count"), batch_id)
        volume.upsert(b.where(grain == "vol_pd").select(
            F.col("k1").alias("province"), F.col("k2").alias("day"), "record_count",
            "success_count"), batch_id)
        b.unpersist()

    wait([records.query, start(stats, run, "metrics", write, trigger=trigger),
          leaderboard_query(records.valid(), provinces, run, top10, trigger)])
    return store.read(KV_BIGINT)


def topic_source(spark: SparkSession, root: str, run_dir: str | None = None,
                 max_files_per_trigger: int = FILES_PER_TRIGGER,
                 max_records_per_trigger: int = RECORDS_PER_TRIGGER,
                 trigger: dict | None = None) -> DataFrame:
    """The three logs read as one stream of at most ``max_records_per_trigger``
    records a batch, landed once per record (rejects included) in a parquet table
    that is returned.

    A file stream takes whole files, and a log may be one large file. So a first
    query copies the logs into files of bounded length, without a shuffle, and the
    second reads ``max_files_per_trigger`` of those at a time."""
    if max_records_per_trigger < max_files_per_trigger:
        raise ValueError("a batch must be allowed at least one record per file")
    run = _run(spark, "topic-source", run_dir)
    streams = [log_stream(spark, root, log, max_files_per_trigger)
               for log in (ORDER_LOG, PAYMENT_LOG, RECHARGE_LOG)]
    union = streams[0].unionByName(streams[1]).unionByName(streams[2])
    split = start(union, run, "split", mode="append", trigger=trigger, sink_path=run.table("split"),
                  max_records_per_file=max_records_per_trigger // max_files_per_trigger)
    wait_for_data(split, trigger)
    bounded = file_topic_stream(spark, run.table("split"), max_files_per_trigger)
    recs = metrics.deduplicated(bounded.select(*RECORD_KEY, "timestamp", "value"))
    sink = run.table("records")
    wait([split, start(recs, run, "records", mode="append", trigger=trigger, sink_path=sink)])
    return spark.read.schema(recs.schema).parquet(sink)


def stream_running_totals(spark: SparkSession, root: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """One query keeping revenue, orders per product and per category current
    as (metric, item, amount) rows."""
    run = _run(spark, "running-totals", run_dir)
    parsed = parse_orders(log_stream(spark, root, ORDER_LOG, max_files_per_trigger))
    records = RecordStream(spark, parsed, run, ["product", "category", "money"], trigger)
    totals = metrics.running_totals(records.valid())
    table = KeyedTable(spark, run.table("totals"), ["metric", "item"])
    zero_totals(run, "totals", table, [("revenue", "", 0)], "metric string, item string, amount bigint")
    wait([records.query, start(totals, run, "totals", upsert_into(table), trigger=trigger)])
    return table.read("metric string, item string, amount bigint")


def stream_tumbling_totals(spark: SparkSession, root: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Day and month payment buckets kept current, accepting records of any
    age (no watermark, so nothing is dropped as late)."""
    run = _run(spark, "tumbling-totals", run_dir)
    parsed = parse_payments(log_stream(spark, root, PAYMENT_LOG, max_files_per_trigger))
    records = RecordStream(spark, parsed, run, ["paid_at", "money"], trigger)
    totals = metrics.tumbling_totals(records.valid())
    table = KeyedTable(spark, run.table("buckets"), ["grain", "bucket"])
    wait([records.query, start(totals, run, "buckets", upsert_into(table), trigger=trigger)])
    return table.read("grain string, bucket string, total_money bigint, payment_count bigint")


def stream_enriched_revenue(spark: SparkSession, root: str, run_dir: str | None = None,
                            max_files_per_trigger: int | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """The order stream joined to the address ranges loaded at start, with
    revenue per province kept current."""
    run = _run(spark, "enriched-revenue", run_dir)
    return _revenue_query(spark, root, log_stream(spark, root, ORDER_LOG, max_files_per_trigger), run, trigger)


def stream_resume(spark: SparkSession, root: str, run_dir: str | None = None,
                  max_files_per_trigger: int | None = None, trigger: dict | None = None,
                  group_id: str = TOPIC_GROUPS[ORDER_TOPIC]) -> DataFrame:
    """Restart the order revenue job from the positions ``group_id`` saved:
    a record is new when its partition has no saved position or its offset is
    at or after it. Results go to a new table (never over older totals), and
    from then on the query's own checkpoint holds positions and state. The start
    positions are kept with the run: a restart uses them again, even if the group
    has saved newer ones since, so no record in between is skipped.

    On Kafka the same positions seed ``startingOffsets``
    (:func:`tidemark.sources.topics.starting_offsets`)."""
    run = _run(spark, "resume", run_dir)
    saved = (read_table(spark, root, CONSUMER_OFFSETS)
             .where((F.col("group_id") == group_id) & (F.col("topic") == ORDER_TOPIC))
             .select("topic", "partition", "until_offset"))
    saved = written_once(VersionedTable(spark, run.table("start_positions")), saved)
    stream = log_stream(spark, root, ORDER_LOG, max_files_per_trigger)
    fresh = (stream.join(broadcast_if_small(saved), ["topic", "partition"], "left")
             .where(F.col("until_offset").isNull() | (F.col("offset") >= F.col("until_offset")))
             .drop("until_offset"))
    return _revenue_query(spark, root, fresh, run, trigger)


def _furthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The next offset to read per topic partition, after the records of one task."""
    ends: dict[tuple, int] = {}
    for batch in batches:
        found = pa.Table.from_batches([batch]).group_by(["topic", "partition"]).aggregate([("offset", "max")])
        for r in found.to_pylist():
            key = r["topic"], r["partition"]
            ends[key] = max(ends.get(key, 0), r["offset_max"] + 1)
    yield pa.RecordBatch.from_arrays(
        [pa.array([t for t, _ in ends], pa.string()), pa.array([p for _, p in ends], pa.int32()), pa.array(ends.values(), pa.int64())],
        ["topic", "partition", "until_offset"])


def read_ledger(spark: SparkSession, run_dir: str) -> DataFrame:
    """The read progress of a ledger run, which may still be going on: the committed batches."""
    path = StreamRun(spark, run_dir).table("positions")
    positions = (spark.read.schema(POSITIONS).parquet(path) if has_table(spark, path)
                 else spark.createDataFrame([], POSITIONS))
    return positions.groupBy(group_of().alias("group_id"), "topic", "partition").agg(F.max("until_offset").alias("until_offset"))


def stream_offset_ledger(spark: SparkSession, root: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Read progress per consumer group, topic and partition: the greatest
    offset read plus one, counting every record.

    Every task adds a few rows with the positions it has reached to a table that
    Spark commits batch by batch, so :func:`read_ledger` shows a batch as soon as it is
    committed, and a replayed batch changes nothing. A topic without a known group is
    listed under its own name."""
    run = _run(spark, "offset-ledger", run_dir)
    logs = [log_stream(spark, root, log, max_files_per_trigger) for log in (ORDER_LOG, PAYMENT_LOG, RECHARGE_LOG)]
    positions = union_all(logs).select(*RECORD_KEY).mapInArrow(_furthest, POSITIONS)
    wait([start(positions, run, "ledger", mode="append", trigger=trigger, sink_path=run.table("positions"))])
    return read_ledger(spark, run.path)


def leaderboard_query(recs: DataFrame, provinces: DataFrame, run: StreamRun,
                      table: VersionedTable, trigger: dict | None) -> StreamingQuery:
    """Complete-mode query ranking province-days by success rate over a
    stream of distinct valid recharge records, replacing ``table`` with the
    top ten each batch. Its state is one row per (province, day), so the
    ranking costs the same in every batch."""
    located = recharge_buckets(with_flags(locate_by_code(recs, provinces)))
    volume = located.groupBy("province", "day").agg(F.count("*").alias("record_count"),
                                                    F.count_if("ok").alias("success_count"))
    return start(top_by_success_rate(volume), run, "top10", lambda b, i: table.replace(b),
                 mode="complete", trigger=trigger)


def stream_leaderboard(spark: SparkSession, root: str, run_dir: str | None = None,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """The top ten province-days by success rate, recomputed in complete mode
    and replacing the whole table each batch."""
    run = _run(spark, "leaderboard", run_dir)
    provinces = load_once(province_dim(read_table(spark, root, PROVINCE_CODES)))
    parsed = parse_recharges(log_stream(spark, root, RECHARGE_LOG, max_files_per_trigger))
    records = RecordStream(spark, parsed, run, ["log_time", "service", "result_code", "province_code"], trigger)
    table = VersionedTable(spark, run.table("top10"))
    wait([records.query, leaderboard_query(records.valid(), provinces, run, table, trigger)])
    return table.read()


def stream_current_avg(spark: SparkSession, root: str, run_dir: str | None = None,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Each phone's current average (the mean of the month of its last-arrived
    payment). The streaming state keeps, per phone, the month of the latest
    arrival, so a phone's row is upserted only with the month its newest
    arrival belongs to; an older arrival never moves it back."""
    run = _run(spark, "current-avg", run_dir)
    parsed = parse_payments(log_stream(spark, root, PAYMENT_LOG, max_files_per_trigger))
    records = RecordStream(spark, parsed, run, ["paid_at", "phone", "money"], trigger)
    stats = metrics.payment_stats(records.valid()).where(F.col("grain") != "day")
    table = KeyedTable(spark, run.table("current_avg"), ["phone"])

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        table.upsert(metrics.current_averages(b), batch_id)
        b.unpersist()

    wait([records.query, start(stats, run, "current-avg", write, trigger=trigger)])
    return table.read(CURRENT_AVG).select("phone", "month", "avg_money")


def stream_reject_counts(spark: SparkSession, root: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Rejected records per topic and reason across the three logs, kept
    current as records stream in, for alerting on a producer that starts
    sending bad records. Only rejected rows reach the de-duplication state."""
    run = _run(spark, "reject-counts", run_dir)
    parsers = [(ORDER_LOG, parse_orders), (PAYMENT_LOG, parse_payments),
               (RECHARGE_LOG, parse_recharges)]
    rejected = [parse(log_stream(spark, root, log, max_files_per_trigger))
                .where(F.col("reject_reason").isNotNull())
                .select(*RECORD_KEY, "timestamp", "reject_reason", "value") for log, parse in parsers]
    records = RecordStream(spark, union_all(rejected), run, [], trigger)
    counts = records.landed().groupBy("topic", "reject_reason").agg(F.count("*").alias("rejected"))
    table = KeyedTable(spark, run.table("rejects"), ["topic", "reject_reason"])
    wait([records.query, start(counts, run, "rejects", upsert_into(table), trigger=trigger)])
    return table.read("topic string, reject_reason string, rejected bigint")


def recharge_minute_kpis_watermarked(spark: SparkSession, root: str, run_dir: str | None = None,
                                     max_files_per_trigger: int | None = None, lateness: str = "10 minutes",
                                     trigger: dict | None = None) -> DataFrame:
    """Per-minute request counters with a lateness bound.

    The minute label is read as event time; a minute closes once the
    watermark (latest event time seen minus ``lateness``) passes it, is
    written once, and its state is dropped. Records later than the bound are
    not counted, and the de-duplication state is bounded by the same
    watermark. Returns the closed minutes.
    """
    run = _run(spark, "minute-kpis-watermarked", run_dir)
    parsed = parse_recharges(log_stream(spark, root, RECHARGE_LOG, max_files_per_trigger))
    recs = (parsed.where(F.col("reject_reason").isNull())
            .select(*RECORD_KEY, "log_time", "service", "result_code", "fee")
            .withColumn("event_minute", F.try_to_timestamp(F.substring("log_time", 1, 12),
                                                           F.lit("yyyyMMddHHmm")))
            .where(F.col("event_minute").isNotNull())
            .withWatermark("event_minute", lateness)
            .dropDuplicatesWithinWatermark(RECORD_KEY))
    reqs = requests_only(recharge_buckets(with_flags(recs)))
    minutes = reqs.groupBy("event_minute", "minute").agg(*kpi_columns())
    sink = run.table("minutes")
    wait([start(minutes, run, "minutes", mode="append", trigger=trigger, sink_path=sink)])
    return (spark.read.schema(minutes.schema).parquet(sink)
            .select("minute", "order_count", "success_count", "fail_count", "success_money"))
