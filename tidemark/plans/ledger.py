"""One ledger table of all money that moved: orders, payments and successful recharges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.audit import union_all
from tidemark.operators.enrich import locate_by_code, locate_by_range, with_ip_num
from tidemark.operators.parse import rejects, valid
from tidemark.operators.recharges import is_ok
from tidemark.plans.orders import parsed_orders, ranges
from tidemark.plans.payments import parsed_payments
from tidemark.plans.recharges import parsed_recharges, provinces
from tidemark.schemas import RECORD_KEY
from tidemark.session import fresh_dir
from tidemark.sinks.tables import has_table

KEY = ["kind", *RECORD_KEY]
COLUMNS = [*RECORD_KEY, "kind", "day", "province", "phone", "amount"]


def calendar_day(text: Column, *forms: str) -> Column:
    """The date that ``text`` spells in exactly one of the ``forms`` (``yyyy-MM-dd``, ``yyyyMMdd``), else null."""
    found = F.lit(None).cast("date")
    for form in forms:
        pattern = form.replace("yyyy", "[0-9]{4}").replace("MM", "[0-9]{2}").replace("dd", "[0-9]{2}")
        found = F.when(text.rlike(rf"^{pattern}\z"), F.try_to_date(text, form)).otherwise(found)
    return found


def transactions(orders: DataFrame, payments: DataFrame, recharges: DataFrame, ranges: DataFrame,
                 provinces: DataFrame) -> DataFrame:
    """Every valid order, valid payment and successful recharge of the parsed records, once."""
    none = F.lit(None).cast("string")

    def rows(df: DataFrame, kind: str, day: Column, province: Column, phone: Column, amount: str) -> DataFrame:
        return df.select(*RECORD_KEY, F.lit(kind).alias("kind"), day.alias("day"), province.alias("province"),
                         phone.alias("phone"), F.col(amount).alias("amount"))

    located = locate_by_range(with_ip_num(valid(orders, "ip", "money", "order_date")), ranges)
    done = locate_by_code(valid(recharges, "log_time", "province_code", "fee", where=is_ok()), provinces)
    return union_all([
        rows(located, "order", calendar_day(F.col("order_date"), "yyyy-MM-dd", "yyyyMMdd"), F.col("province"), none, "money"),
        rows(valid(payments, "paid_at", "phone", "money"), "payment", calendar_day(F.substring("paid_at", 1, 10), "yyyy-MM-dd"),
             none, F.col("phone"), "money"),
        rows(done, "recharge", calendar_day(F.substring("log_time", 1, 8), "yyyyMMdd"), F.col("province"), none, "fee")])


def transaction_ledger_job(spark: SparkSession, root: str, path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """Add the transactions that the ledger at ``path`` lacks and return the ledger.

    The table is partitioned by day, so a late record joins its own day, and only the
    days that the new records fall in are read to find those already there. Rejected
    records are written to ``quarantine_path`` with their reason."""
    path = path or fresh_dir(spark, "ledger")
    logs = [parsed_orders(spark, root), parsed_payments(spark, root), parsed_recharges(spark, root)]
    union_all([rejects(log) for log in logs]).write.mode("overwrite").parquet(quarantine_path or fresh_dir(spark, "ledger-rejects"))
    found = transactions(*logs, ranges(spark, root), provinces(spark, root))
    if has_table(spark, path):
        found = found.checkpoint()
        days = [r["day"] for r in found.select("day").distinct().collect()]  # calendar days: a small set
        known = spark.read.schema(found.schema).parquet(path).where(F.col("day").isin([d for d in days if d]) | F.col("day").isNull())
        found = found.join(known.select(*KEY), KEY, "left_anti")
    found.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*COLUMNS)
