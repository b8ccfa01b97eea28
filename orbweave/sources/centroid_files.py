"""Centroid files: plain seed lines ``x,y`` or round results ``x,y<TAB>old_x,old_y``.

A file is read in line order up to, not including, its first empty line; later
lines are ignored. ``cid`` is the 0-based position among the lines read, so a
repeated line gives a second centroid with a higher cid. A line read that has
any other form fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbweave.functions import drop_final_cr, drop_final_newline

NUMBER = r"(-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
CENTROID_LINE = rf"^{NUMBER},{NUMBER}(?:\t{NUMBER},{NUMBER})?\z"


def read_centroid_files(spark: SparkSession, path: str) -> DataFrame:
    """Read centroid text files into ``centroid_set`` (file name), ``line_no`` (1-based) and ``line``.

    Each file is a handful of lines, so it is read whole and split in place.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("centroid_set"),
        F.col("value"),
    )
    body = drop_final_newline("value")
    return raw.select(
        "centroid_set", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    ).select("centroid_set", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def parse_centroid_lines(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Number the lines read of each centroid set and split them into current and previous pairs.

    Output: ``centroid_set, cid, cx, cy, old_cx, old_cy`` (doubles; the old
    pair is null for a plain seed line), plus ``text``, the line's text before
    any tab, when ``keep_text`` is set.
    """
    line = drop_final_cr("line")
    per_set = Window.partitionBy("centroid_set")
    first_blank = F.min(F.when(line == "", F.col("line_no"))).over(per_set)
    read = lines.select("centroid_set", "line_no", line.alias("line"), first_blank.alias("stop")).where(
        F.col("stop").isNull() | (F.col("line_no") < F.col("stop"))
    )
    ok = F.col("line").rlike(CENTROID_LINE)

    def part(i: int) -> F.Column:
        return F.regexp_extract("line", CENTROID_LINE, i)

    def num(i: int) -> F.Column:
        return F.when(part(i) != "", part(i).cast("double"))

    checked = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed centroid line in "), F.col("centroid_set"), F.lit(": "), F.col("line")))
    )
    cols = [
        "centroid_set",
        (F.row_number().over(per_set.orderBy("line_no")) - 1).cast("int").alias("cid"),
        num(1).alias("cx"),
        num(2).alias("cy"),
        num(3).alias("old_cx"),
        num(4).alias("old_cy"),
    ]
    if keep_text:
        cols.append(F.split("line", "\t").getItem(0).alias("text"))
    return read.where(checked).select(*cols)


PARSE_CENTROID_LINES_SQL = """
WITH marked AS (
  SELECT centroid_set, line_no, line,
         min(CASE WHEN line = '' THEN line_no END) OVER (PARTITION BY centroid_set) AS stop
  FROM centroid_lines
), kept AS (
  SELECT * FROM marked WHERE stop IS NULL OR line_no < stop
)
SELECT centroid_set,
       (row_number() OVER (PARTITION BY centroid_set ORDER BY line_no) - 1)::INTEGER AS cid,
       CAST(split_part(split_part(line, chr(9), 1), ',', 1) AS DOUBLE) AS cx,
       CAST(split_part(split_part(line, chr(9), 1), ',', 2) AS DOUBLE) AS cy,
       CAST(nullif(split_part(split_part(line, chr(9), 2), ',', 1), '') AS DOUBLE) AS old_cx,
       CAST(nullif(split_part(split_part(line, chr(9), 2), ',', 2), '') AS DOUBLE) AS old_cy
FROM kept
"""
