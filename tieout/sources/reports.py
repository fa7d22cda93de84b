"""Report files: the break detail CSV, the summary CSV and the audit report.

Each writer returns the lines it wrote as ``(line_no, line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import csv_line
from tieout.operators.ordering import with_positions

BREAKS_HEADER = "txn_id,status,internal_amount,settled_amount,settled_count,break_amount"
SUMMARY_HEADER = "break_type,count,amount"


def _header(df: DataFrame, text: str) -> DataFrame:
    return df.sparkSession.range(1).select(F.lit(1).cast("bigint").alias("line_no"), F.lit(text).alias("line"))


def breaks_lines(breaks: DataFrame) -> DataFrame:
    """The break file's lines: header, then breaks by status and txn_id.

    The header comes first as its own partition. The breaks follow in
    range-partitioned order, so part files read in part order give the
    file's line sequence.
    """
    numbered = with_positions(breaks, ["status", "txn_id"])
    data = numbered.select(
        (F.col("position") + 1).alias("line_no"),
        csv_line(
            F.col("txn_id"),
            F.col("status"),
            F.col("internal_amount").cast("string"),
            F.col("settled_amount").cast("string"),
            F.col("settled_count").cast("string"),
            F.col("break_amount").cast("string"),
        ).alias("line"),
    ).sortWithinPartitions("line_no")
    return _header(breaks, BREAKS_HEADER).union(data)


def summary_lines(summary: DataFrame) -> DataFrame:
    """The summary file's six lines: header, four types in report order, TOTAL."""
    data = summary.select(
        (F.col("report_order") + 1).cast("bigint").alias("line_no"),
        csv_line(F.col("break_type"), F.col("count").cast("string"), F.col("amount").cast("string")).alias("line"),
    )
    return _header(summary, SUMMARY_HEADER).unionByName(data)


def write_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write ordered lines as text part files, replacing ``path``."""
    lines.select(F.col("line").alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)
    return lines


def write_single_file(lines: DataFrame, path: str) -> DataFrame:
    """Write a short, bounded set of lines, computed once, as exactly one text file at ``path``."""
    lines = lines.sparkSession.createDataFrame(lines.collect(), lines.schema)
    one = lines.repartition(1).sortWithinPartitions("line_no")
    one.select(F.col("line").alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)
    return lines


def write_breaks_csv(breaks: DataFrame, path: str) -> DataFrame:
    """Write the break detail file under ``path`` and return its lines."""
    lines = breaks_lines(breaks)
    write_lines(lines, path)
    return lines


def write_summary_csv(summary: DataFrame, path: str) -> DataFrame:
    """Write the summary file as one file under ``path`` and return its lines."""
    return write_single_file(summary_lines(summary), path)
