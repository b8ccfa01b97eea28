"""Typed scans of the project's tables.

Parquet tables are read with their declared schema so that column pruning and
filter pushdown reach the scan. Delimited text exports are read the way a
comma-separated, unquoted export is meant to be read: fields split at every
comma, unparseable values become null and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbweave.schemas import POINTS, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    header: bool = True,
) -> DataFrame:
    """Read comma-separated text with no quoting against a declared schema.

    A schema shorter than the lines keeps only the leading fields; text that
    does not parse as the declared type becomes null and the row is kept.
    With ``header=False`` a header line is read as data, its typed fields null.
    """
    return (
        spark.read.option("sep", ",")
        .option("quote", "")
        .option("escape", "")
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .schema(schema)
        .csv(path)
    )


def read_points_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless ``x,y`` point lines; later fields are ignored and a bad line fails the read.

    Lines are parsed permissively (so trailing fields are dropped) and a line
    whose first two fields are not integers raises an error when it is read.
    """
    raw = (
        spark.read.option("sep", ",")
        .option("quote", "")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .schema(POINTS)
        .csv(path)
    )
    ok = F.col("x").isNotNull() & F.col("y").isNotNull()
    bad = F.raise_error(F.lit(f"a point line under {path} does not start with two integers"))
    return raw.select(
        F.when(ok, F.col("x")).otherwise(bad).alias("x"),
        F.when(ok, F.col("y")).otherwise(bad).alias("y"),
    )
