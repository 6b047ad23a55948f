"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    The files replace the lineage: a lost executor costs no recomputation, and a
    result that is used several times is computed once.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Texts that are sent to a Python process at a time.
TEXTS_AT_A_TIME = "200"


def send_few_texts(spark: SparkSession) -> None:
    """Lower the session's number of rows per Arrow batch, since texts are long rows.

    A batch is held by the executor and by its Python process, so this bounds the
    memory of both. It applies to every query that the session plans afterwards.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_A_TIME)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes, without decoding."""
    return column.cast(pa.binary()).to_pylist()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once per row.

    A plain column used inside a lambda can be replaced by its definition when
    the optimizer merges projections or pushes a filter down, and would then be
    computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


#: Ids that may be sent to every task: at most 16 MB.
BROADCAST_IDS = 1_000_000


def with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids`` (``left_semi``) or not (``left_anti``).

    ``ids`` is stored and counted first. A list within the bound goes to the tasks
    that read the texts; a longer one is joined by shuffling.
    """
    ids = stored(ids.select("doc_id").where("doc_id is not null").distinct(), "ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)
