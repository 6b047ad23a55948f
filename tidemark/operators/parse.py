"""Turn raw log records into typed rows, keeping rejects with a reason.

Each parser maps every input row to one output row with the envelope columns,
the typed fields (null on rejects) and ``reject_reason`` (null on valid rows).
Parsing is row-local, so it runs before de-duplication: the shuffle on the
record key then carries only the typed columns a job needs, not the raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import json_object_fields, not_json_object, whole_number
from tidemark.schemas import (BAD_AMOUNT, BAD_JSON, ENVELOPE_COLUMNS, MISSING_FIELD,
                              RECHARGE_REQUEST, SHORT_DATE, SHORT_LINE, SHORT_TIME)
from tidemark.sources.tables import distinct_records

ORDER_FIELDS = ["order_date", "ip", "category", "product", "money"]
PAYMENT_FIELDS = ["paid_at", "phone", "money"]
RECHARGE_FIELDS = ["log_time", "service", "result_code", "province_code", "fee"]


def _typed(reason, fields: dict) -> list:
    ok = reason.isNull()
    return [F.when(ok, expr).alias(name) for name, expr in fields.items()] + [
        reason.alias("reject_reason")]


def parse_orders(raw: DataFrame) -> DataFrame:
    """Order lines ``date ip category product amount``, split on every single
    space (two spaces give an empty field). Valid with at least five fields and
    a whole-number amount; later fields are ignored."""
    staged = raw.select(*ENVELOPE_COLUMNS, F.split("value", " ", -1).alias("_f"))
    staged = staged.withColumn("_money", whole_number(F.get("_f", 4)))
    reason = (F.when(F.size("_f") < 5, F.lit(SHORT_LINE))
              .when(F.col("_money").isNull(), F.lit(BAD_AMOUNT)))
    return staged.select(*ENVELOPE_COLUMNS, *_typed(reason, {
        "order_date": F.get("_f", 0),
        "ip": F.get("_f", 1),
        "category": F.get("_f", 2),
        "product": F.get("_f", 3),
        "money": F.col("_money"),
    }))


def parse_payments(raw: DataFrame) -> DataFrame:
    """Payment JSON objects with ``date``, ``phoneNum`` and ``money`` (and the
    optional ``channel``). Reasons, first that applies: bad_json,
    missing_field, short_date (under 10 characters), bad_amount."""
    staged = raw.select(*ENVELOPE_COLUMNS,
                        json_object_fields("value", ["date", "phoneNum", "money", "channel"])
                        .alias("_j"))
    staged = staged.withColumn("_money", whole_number(F.col("_j.object.money")))
    j = F.col("_j.object")
    reason = (F.when(not_json_object(F.col("_j")), F.lit(BAD_JSON))
              .when(j["date"].isNull() | j["phoneNum"].isNull() | j["money"].isNull(),
                    F.lit(MISSING_FIELD))
              .when(F.length(j["date"]) < 10, F.lit(SHORT_DATE))
              .when(F.col("_money").isNull(), F.lit(BAD_AMOUNT)))
    return staged.select(*ENVELOPE_COLUMNS, *_typed(reason, {
        "paid_at": j["date"],
        "phone": j["phoneNum"],
        "money": F.col("_money"),
        "channel": j["channel"],
    }))


def parse_recharges(raw: DataFrame) -> DataFrame:
    """Recharge JSON objects. Valid when logOutTime has at least 12
    characters, serviceName is present, chargefee is a whole number and
    bussinessRst is present on requests. A missing provinceCode, or a missing
    bussinessRst on other services, is kept as null."""
    names = ["logOutTime", "serviceName", "bussinessRst", "provinceCode", "chargefee"]
    staged = raw.select(*ENVELOPE_COLUMNS, json_object_fields("value", names).alias("_j"))
    staged = staged.withColumn("_fee", whole_number(F.col("_j.object.chargefee")))
    j = F.col("_j.object")
    missing = (j["logOutTime"].isNull() | j["serviceName"].isNull() | j["chargefee"].isNull()
               | ((j["serviceName"] == RECHARGE_REQUEST) & j["bussinessRst"].isNull()))
    reason = (F.when(not_json_object(F.col("_j")), F.lit(BAD_JSON))
              .when(missing, F.lit(MISSING_FIELD))
              .when(F.length(j["logOutTime"]) < 12, F.lit(SHORT_TIME))
              .when(F.col("_fee").isNull(), F.lit(BAD_AMOUNT)))
    return staged.select(*ENVELOPE_COLUMNS, *_typed(reason, {
        "log_time": j["logOutTime"],
        "service": j["serviceName"],
        "result_code": j["bussinessRst"],
        "province_code": j["provinceCode"],
        "fee": F.col("_fee"),
    }))


def records(parsed: DataFrame) -> DataFrame:
    """One parsed row per distinct record, valid or rejected."""
    return distinct_records(parsed)


def valid(parsed: DataFrame, *columns: str, where: Column | None = None) -> DataFrame:
    """Distinct valid records with the requested typed columns.

    Filtering before de-duplication is exact because copies of a record parse
    identically; it keeps rejects (and rows failing the optional row-level
    ``where``) out of the shuffle.
    """
    keep = F.col("reject_reason").isNull()
    if where is not None:
        keep = keep & where
    return distinct_records(parsed.where(keep), *columns)


def rejects(parsed: DataFrame) -> DataFrame:
    """Distinct rejected records with their envelope and reason (the quarantine)."""
    return distinct_records(parsed.where(F.col("reject_reason").isNotNull()),
                            "timestamp", "value", "reject_reason")
