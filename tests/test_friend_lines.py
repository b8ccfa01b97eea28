"""Friendship export lines: typing, the short-schema scan, validation and reading raw files."""

from __future__ import annotations

import datetime as dt
import os

from orbweave.plans.line_reports import run_friend_export_ingest
from orbweave.schemas import FRIEND_LINES
from orbweave.sources import friend_lines as fl
from tests.conftest import assert_same_rows

HEADER = "friend_rel,person_id,my_friend,since,description"

# Made-up export lines covering each kind of defect.
LINES = [
    HEADER,
    "1,10,20,2020-01-02,Friend",
    "2,10,21,2020-01-02,Friend\r",
    "",
    "3,n/a,22,2020-01-03,Colleague",
    "4,11,1e3,2020-01-04,Friend",
    "5,12,23,2020/01/05,Friend",
    "6,12,24,,friend ",
    "7,13",
    "8,13,25,2020-01-06,Friend,extra",
    '9,14,26,2020-01-07,"Friend, old"',
    "10,15,99999999999999999999,2020-01-08,Friend",
    "11,15,27,2021-02-30,Friend",
    "-12,+16,28,2020-01-09,Friend",
    "\r",
]


def lines_df(spark):
    return spark.createDataFrame([("f1", i + 1, line) for i, line in enumerate(LINES)], FRIEND_LINES)


def test_parse_keeps_rows_with_null_fields(spark):
    d = dt.date
    expected = [
        ("f1", 2, 1, 10, 20, d(2020, 1, 2), "Friend"),
        ("f1", 3, 2, 10, 21, d(2020, 1, 2), "Friend"),
        ("f1", 5, 3, None, 22, d(2020, 1, 3), "Colleague"),
        ("f1", 6, 4, 11, None, d(2020, 1, 4), "Friend"),
        ("f1", 7, 5, 12, 23, None, "Friend"),
        ("f1", 8, 6, 12, 24, None, "friend "),
        ("f1", 9, 7, 13, None, None, None),
        ("f1", 10, 8, 13, 25, d(2020, 1, 6), "Friend"),
        ("f1", 11, 9, 14, 26, d(2020, 1, 7), '"Friend'),
        ("f1", 12, 10, 15, None, d(2020, 1, 8), "Friend"),
        ("f1", 13, 11, 15, 27, None, "Friend"),
        ("f1", 14, -12, None, 28, d(2020, 1, 9), "Friend"),
    ]
    assert_same_rows(fl.parse_friend_lines(lines_df(spark)), expected)


def test_prefix_scan_reads_two_fields(spark):
    got = {r["line_no"]: (r["friend_rel"], r["person_id"]) for r in fl.friend_lines_prefix_scan(lines_df(spark)).collect()}
    assert got[9] == (7, 13) and got[5] == (3, None) and got[10] == (8, 13) and got[14] == (-12, None)
    assert 1 not in got and 4 not in got and 15 not in got


def test_validation_reasons_in_rule_order(spark):
    got = {r["line_no"]: r["reason"] for r in fl.validate_friend_lines(lines_df(spark)).collect()}
    assert got == {
        5: "bad_integer",
        6: "bad_integer",
        7: "bad_date",
        9: "field_count",
        10: "field_count",
        11: "field_count",
        12: "bad_integer",
        13: "bad_date",
        14: "bad_integer",
    }
    accepted = fl.accepted_friend_lines(lines_df(spark)).count()
    assert accepted + len(got) == 12


def test_export_files_round_trip(spark, tmp_dir):
    src = os.path.join(tmp_dir, "exports")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w", newline="") as f:
        f.write("\n".join(LINES) + "\n")
    with open(os.path.join(src, "b.csv"), "w", newline="") as f:
        f.write(HEADER + "\n20,1,2,2019-05-05,Friend\n20,1,2,2019-05-05,Friend\n")
    lines = fl.read_export_files(spark, src)
    assert lines.where("file = 'a.csv'").count() == len(LINES)
    friends, rejected = run_friend_export_ingest(spark, src, os.path.join(tmp_dir, "out"))
    assert friends.count() == 3 + 2
    assert rejected.count() == 9
    b = sorted(r["line_no"] for r in friends.where("file = 'b.csv'").collect())
    assert b == [2, 3]
