"""The recharge report tables, kept current in a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.audit import union_all
from tidemark.operators.enrich import locate_by_code
from tidemark.operators.parse import parse_recharges
from tidemark.operators.recharges import top_by_success_rate
from tidemark.schemas import HOURLY_MONEY_REPORT, PROVINCE_CODES, RECHARGE_LOG
from tidemark.sinks.database import ClientDatabase, FolderDatabase
from tidemark.sinks.tables import VersionedTable
from tidemark.sources.dims import province_dim
from tidemark.sources.tables import read_table
from tidemark.streaming import jobs, metrics

# Table: key (None: replaced as a whole), columns.
TABLES = {"moneycount": (["period"], "period string, money bigint, num bigint"),
          "cityfail": (["province", "period"], "province string, period string, num bigint"),
          "cityandnum": (["province", "period"], "province string, period string, num bigint, successnum bigint"),
          "citytop": (None, "province string, period string, rate double")}
COLUMNS = "table_name string, province string, period string, money bigint, num bigint, successnum bigint, rate double"


def recharge_report_tables_job(spark: SparkSession, root: str, run_dir: str | None = None,
                               max_files_per_trigger: int | None = None, trigger: dict | None = None,
                               source: DataFrame | None = None,
                               database: ClientDatabase | FolderDatabase | None = None) -> DataFrame:
    """Keep four report tables current as recharge records stream in.

    ``moneycount`` has the money and number of successful requests per hour and starts with
    the existing hourly report; ``cityfail`` the failures and ``cityandnum`` the records and
    successes per province and day; ``citytop`` the ten province-days with the highest
    success rate. The first three are merged by key with absolute values, the last is
    replaced as a whole. Returns all rows with the name of their table. ``source`` is a stream of
    envelope rows that delivers each record once, ``database`` where the tables are; by
    default the log of the data folder and tables in the run folder. Rejected records are
    quarantined (:func:`tidemark.streaming.jobs.read_quarantine`)."""
    run = jobs._run(spark, "recharge-reports", run_dir)
    database = database or FolderDatabase(spark, run.table("reports"))
    provinces = jobs.load_once(province_dim(read_table(spark, root, PROVINCE_CODES)))
    stream = source if source is not None else jobs.log_stream(spark, root, RECHARGE_LOG, max_files_per_trigger)
    begun = VersionedTable(spark, run.table("hourly-begun"))
    if begun.latest() is None:  # before the first batch, so older hours never replace newer ones
        hours = read_table(spark, root, HOURLY_MONEY_REPORT).dropDuplicates(["hour"]).select(
            F.col("hour").alias("period"), F.col("success_money").alias("money"), F.col("success_count").alias("num"))
        database.upsert("moneycount", ["period"], hours, -1)
        begun.replace(hours.limit(0))
    records = jobs.RecordStream(spark, parse_recharges(stream), run, ["log_time", "service", "result_code", "province_code", "fee"],
                                trigger, source is not None)
    located = locate_by_code(records.valid(), provinces)

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        pair = [F.col("k1").alias("province"), F.col("k2").alias("period")]
        rows = {"moneycount": b.where("grain = 'hour'").select(
                    F.col("k1").alias("period"), F.col("success_money").alias("money"), F.col("success_count").alias("num")),
                "cityfail": b.where("grain = 'fail_pd'").select(*pair, F.col("fail_count").alias("num")),
                "cityandnum": b.where("grain = 'vol_pd'").select(
                    *pair, F.col("record_count").alias("num"), F.col("success_count").alias("successnum"))}
        for table, found in rows.items():
            database.upsert(table, TABLES[table][0], found, batch_id)
        b.unpersist()

    def rank(batch: DataFrame, batch_id: int) -> None:
        volume = batch.where("grain = 'vol_pd'").withColumnsRenamed({"k1": "province", "k2": "day"})
        database.replace("citytop", top_by_success_rate(volume).select(
            "province", F.col("day").alias("period"), F.col("success_rate").alias("rate")))

    volumes = metrics.recharge_stats(located).where("grain = 'vol_pd'")
    jobs.wait([records.query, jobs.start(metrics.recharge_stats(located), run, "metrics", write, trigger=trigger),
               jobs.start(volumes, run, "ranking", rank, mode="complete", trigger=trigger)])
    empty = spark.createDataFrame([], COLUMNS)
    return empty.unionByName(union_all([
        database.read(table, key, schema).withColumn("table_name", F.lit(table)).select(
            *[F.col(c) if c in (*_names(schema), "table_name") else F.lit("" if (c, table) == ("province", "moneycount") else None)
              .cast(empty.schema[c].dataType).alias(c) for c in empty.columns]) for table, (key, schema) in TABLES.items()]))


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(",")]
