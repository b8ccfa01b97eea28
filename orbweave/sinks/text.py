"""Text and table sinks.

Delimited output has no header and no quoting, and null is written as an empty
field, the way a plain comma-separated export is read back. A sink fails when
its folder exists; only the report sink replaces what it has written before.
"""

from __future__ import annotations

import sys
import time
import uuid
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweave.sinks.work import made, made_under, remove

def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write rows as unquoted, headerless delimited text; null becomes an empty field."""
    (
        df.write.mode(mode)
        .option("sep", sep)
        .option("header", "false")
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists", partition_by: str | None = None) -> None:
    """Write one text line per row from a string column, optionally one folder per value of ``partition_by``."""
    cols = [column] + ([partition_by] if partition_by else [])
    writer = df.select(*cols).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def write_id_lines(df: DataFrame, path: str, column: str = "person_id") -> None:
    """One id per line; a null id is written as an empty line."""
    write_lines(df.select(F.coalesce(F.col(column).cast("string"), F.lit("")).alias("line")), path)


def _entries(spark: SparkSession, folder: str) -> list[str]:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def write_report_lines(df: DataFrame, report_dir: str, column: str = "line") -> str:
    """Replace the report in ``report_dir``; returns the folder written.

    Each report goes into a new ``run=...`` folder, named so that later ones sort last, and the reports that this process
    wrote there before are removed once it is complete: a reader always finds a whole report. Reports of earlier processes
    stay on disk, as nothing proves that they may go, but :func:`read_latest_report` never reads them. A folder
    that holds anything but reports is refused and left as it is.
    """
    spark = df.sparkSession
    foreign = [name for name in _entries(spark, report_dir) if not name.startswith("run=")]
    if foreign:
        raise ValueError(f"{report_dir} holds {foreign[0]}, which is no report; nothing was written")
    seconds, rest = divmod(time.time_ns(), 1_000_000_000)
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime(seconds)) + f"-{rest:09d}-{uuid.uuid4().hex[:8]}"
    target = f"{report_dir.rstrip('/')}/run={stamp}"
    write_lines(df, target, column=column)
    for earlier in made_under(report_dir):
        remove(spark, earlier)
    made(target)
    return target


def read_latest_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The lines of the newest report under ``report_dir``."""
    runs = sorted(name for name in _entries(spark, report_dir) if name.startswith("run="))
    if not runs:
        raise ValueError(f"no report has been written under {report_dir}")
    return spark.read.text(f"{report_dir.rstrip('/')}/{runs[-1]}").withColumnRenamed("value", "line")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_points(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``x,y`` point lines without header, readable by the point scan."""
    df.select(F.col("x").cast("bigint"), F.col("y").cast("bigint")).write.mode(mode).option("header", "false").csv(path)


def print_rows(df: DataFrame, out: TextIO | None = None, sep: str = ",") -> int:
    """Print every row as delimited text, one partition at a time, and return the row count.

    Rows are streamed to the driver with ``toLocalIterator`` so that only one
    partition is held in driver memory at once.
    """
    out = out or sys.stdout
    n = 0
    for row in df.toLocalIterator():
        out.write(sep.join("" if v is None else str(v) for v in row) + "\n")
        n += 1
    out.flush()
    return n
