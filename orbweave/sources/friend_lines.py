"""Raw friendship export lines: typing, a short-schema prefix scan and validation.

An export file is comma-separated with no quoting, a header line
``friend_rel,person_id,my_friend,since,description`` and dirty content: short
or long lines, text in id fields, bad dates, carriage returns, empty lines.
The input is a DataFrame ``file, line_no, line``; every step is a projection
or filter, so files are typed in parallel with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbweave.functions import drop_final_cr, drop_final_newline, strict_bigint, strict_date
from orbweave.functions.columns import BIGINT_TEXT, DATE_TEXT

HEADER = "friend_rel,person_id,my_friend,since,description"
FIELD_NAMES = ["friend_rel", "person_id", "my_friend", "since", "description"]


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read export files as ``file, line_no, line`` (1-based line numbers, file name only).

    Line numbers need each file in order, so a file is read whole by one task;
    files are spread over tasks.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file"), "value"
    )
    body = drop_final_newline("value")
    return raw.select("file", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        "file", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither the header nor empty, with the final carriage return dropped as ``text``."""
    text = drop_final_cr("line")
    return lines.select("file", "line_no", "line", text.alias("text")).where(
        (F.col("text") != "") & (F.col("text") != HEADER)
    )


def _field(i: int) -> F.Column:
    """Field i (0-based) of the split text, null when missing or empty."""
    v = F.get(F.split("text", ",", -1), i)
    return F.when(v != "", v)


def parse_friend_lines(lines: DataFrame) -> DataFrame:
    """Type every data line: ids as bigint, the date as a date, the kind as text; bad or missing fields null."""
    return _data_lines(lines).select(
        "file",
        "line_no",
        strict_bigint(_field(0)).alias("friend_rel"),
        strict_bigint(_field(1)).alias("person_id"),
        strict_bigint(_field(2)).alias("my_friend"),
        strict_date(_field(3)).alias("since"),
        _field(4).alias("description"),
    )


PARSE_FRIEND_LINES_SQL = r"""
WITH t AS (
  SELECT file, line_no,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM friend_lines
), d AS (
  SELECT file, line_no, string_split(text, ',') AS f FROM t
  WHERE text <> '' AND text <> 'friend_rel,person_id,my_friend,since,description'
)
SELECT file, line_no,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS friend_rel,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS person_id,
       CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS my_friend,
       CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[4] AS DATE) END AS since,
       nullif(f[5], '') AS description
FROM d
"""


def friend_lines_prefix_scan(lines: DataFrame) -> DataFrame:
    """Only the leading ``friend_rel, person_id`` of every data line; later fields play no part."""
    return _data_lines(lines).select(
        "file",
        "line_no",
        strict_bigint(_field(0)).alias("friend_rel"),
        strict_bigint(_field(1)).alias("person_id"),
    )


FRIEND_LINES_PREFIX_SCAN_SQL = r"""
WITH t AS (
  SELECT file, line_no,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM friend_lines
), d AS (
  SELECT file, line_no, string_split(text, ',') AS f FROM t
  WHERE text <> '' AND text <> 'friend_rel,person_id,my_friend,since,description'
)
SELECT file, line_no,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS friend_rel,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS person_id
FROM d
"""


def _rejection_reason() -> F.Column:
    fields = F.split("text", ",", -1)

    def good_int(i: int) -> F.Column:
        v = F.get(fields, i)
        return v.rlike(BIGINT_TEXT) & v.try_cast("bigint").isNotNull()

    date = F.get(fields, 3)
    good_date = (date == "") | (date.rlike(DATE_TEXT) & F.try_to_date(date, "yyyy-MM-dd").isNotNull())
    return (
        F.when(F.size(fields) != 5, F.lit("field_count"))
        .when(~(good_int(0) & good_int(1) & good_int(2)), F.lit("bad_integer"))
        .when(~good_date, F.lit("bad_date"))
    )


def classify_friend_lines(lines: DataFrame) -> DataFrame:
    """Every data line with ``reason``: null for an accepted line, else the first rule it fails."""
    return _data_lines(lines).select("*", _rejection_reason().alias("reason"))


def validate_friend_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: ``file, line_no, line, reason`` of every rejected data line."""
    return classify_friend_lines(lines).where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def accepted_friend_lines(lines: DataFrame) -> DataFrame:
    """Accepted data lines, typed as in :func:`parse_friend_lines`."""
    accepted = classify_friend_lines(lines).where(F.col("reason").isNull()).select("file", "line_no", "line")
    return parse_friend_lines(accepted)


def merge_friend_lines(friends: DataFrame, accepted: DataFrame) -> DataFrame:
    """The friendship table after a load: accepted lines add friendships or replace those with the same ``friend_rel``.

    Of several lines for one friendship the last one counts, by file name and line number.
    """
    place, row = F.struct("file", "line_no"), F.struct(*FIELD_NAMES)
    latest = accepted.groupBy("friend_rel").agg(F.max_by(row, place).alias("latest")).select("latest.*")
    return friends.join(latest, "friend_rel", "left_anti").select(*FIELD_NAMES).unionByName(latest)


VALIDATE_FRIEND_LINES_SQL = r"""
WITH t AS (
  SELECT file, line_no, line,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM friend_lines
), d AS (
  SELECT file, line_no, line, string_split(text, ',') AS f FROM t
  WHERE text <> '' AND text <> 'friend_rel,person_id,my_friend,since,description'
), r AS (
  SELECT file, line_no, line,
         CASE
           WHEN len(f) <> 5 THEN 'field_count'
           WHEN NOT (coalesce(regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, false)
                 AND coalesce(regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL, false)
                 AND coalesce(regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL, false))
             THEN 'bad_integer'
           WHEN NOT (f[4] = '' OR coalesce(regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                           AND TRY_CAST(f[4] AS DATE) IS NOT NULL, false))
             THEN 'bad_date'
         END AS reason
  FROM d
)
SELECT file, line_no, line, reason FROM r WHERE reason IS NOT NULL
"""

LOAD_FRIEND_EXPORTS_SQL = (
    f"WITH rejected AS ({VALIDATE_FRIEND_LINES_SQL}), typed AS ({PARSE_FRIEND_LINES_SQL})"
    """, latest AS (
  SELECT friend_rel, person_id, my_friend, since, description
  FROM typed ANTI JOIN rejected USING (file, line_no)
  QUALIFY row_number() OVER (PARTITION BY friend_rel ORDER BY file DESC, line_no DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT friend_rel, person_id, my_friend, since, description FROM friends ANTI JOIN latest USING (friend_rel)
"""
)
