"""Parquet landing tables read with declared schemas, and table writes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tieout.schemas import BREAK_TYPE_TABLE, LEDGER_ENTRIES, ORDERS, SETTLEMENT_FEED

#: No arriving file is ever too old to be read by a stream.
MAX_FILE_AGE = "36500d"


def table_path(folder: str, name: str) -> str:
    """The path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Raw ledger legs as landed."""
    return spark.read.schema(LEDGER_ENTRIES).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw settlement records as received."""
    return spark.read.schema(SETTLEMENT_FEED).parquet(path)


def read_break_types(spark: SparkSession, path: str) -> DataFrame:
    """The four break types with report order and description."""
    return spark.read.schema(BREAK_TYPE_TABLE).parquet(path)


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """Business events to post: key, total price and date of each order."""
    return spark.read.parquet(path).select(*[f.name for f in ORDERS.fields])


def ledger_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_ledger(spark, table_path(folder, "ledger_entries"))


def feed_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table_path(folder, "settlement_feed"))


def break_types_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_break_types(spark, table_path(folder, "break_types"))


def orders_in(spark: SparkSession, folder: str) -> DataFrame:
    return read_orders(spark, table_path(folder, "orders"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing what was there, and read it back.

    Reading back cuts the lineage: later steps start from the stored table. The schema is known, so an empty table reads back too.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None where nothing has been written yet. Any other failure is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ran to its end."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
