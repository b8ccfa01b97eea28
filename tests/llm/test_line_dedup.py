import random

from pyspark.sql import functions as F

from orbweave.llm import line_dedup
from tests.llm.corpora import component_roots, families, prose


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("row_id", F.monotonically_increasing_id())


def similar(left, right):
    a, b = ({line[i : i + 8] for i in range(max(1, len(line) - 7))} for line in (left, right))
    return 100 * len(a & b) >= 80 * len(a | b)


def test_groups_equal_those_of_all_pairs_of_lines(spark):
    lines = families(seed=11, bases=10, copies=6, words=40)
    random.Random(2).shuffle(lines)
    rows = [(i, "\n".join(lines[i * 4 : i * 4 + 4])) for i in range(len(lines) // 4)]
    places = {(i, n): line for i, text in rows for n, line in enumerate(text.split("\n"))}
    expected = component_roots(sorted(places), lambda a, b: similar(places[a], places[b]))
    got = {(r.doc_id, r.line_no): (r.keep_doc_id, r.keep_line_no, r.kept) for r in line_dedup.duplicate_lines(frame(spark, rows)).collect()}
    same = sum(got[p][:2] == expected[p] for p in places)
    assert len(got) == len(places) and same >= 0.98 * len(places)
    assert all(kept == (place == (doc_id, line_no)) for place, (doc_id, line_no, kept) in got.items())


def test_odd_texts(spark):
    # made up for the test: exact copies, blank lines, one-character lines, missing texts and ids
    long = " ".join(prose(random.Random(5), 3000))
    rows = [(1, "a\n\nsame line here\nb"), (2, "same line here\n \na"), (3, None), (4, ""), (None, long), (6, long + "x"), (7, "퟿\r\n\x00")]
    got = {(r.doc_id, r.line_no): r for r in line_dedup.duplicate_lines(frame(spark, rows)).collect()}
    assert len(got) == 4 + 3 + 1 + 1 + 1 + 1 + 2
    assert {p for p, r in got.items() if not r.kept} == {(2, 0), (2, 2), (6, 0)}
    assert (got[2, 0].keep_doc_id, got[2, 0].keep_line_no, got[2, 0].group_size) == (1, 2, 2)


def test_text_without_repeated_lines(spark):
    rows = [(1, "first line\nshared line", 22, "x"), (2, "shared line\n\nown words", 22, "y"), (3, "shared line", 11, "z"), (4, None, 0, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, root string")
    cleaned = line_dedup.without_duplicate_lines(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in cleaned.collect()} == {1: ("first line\nshared line", 22), 2: ("\nown words", 10), 4: (None, 0)}


def test_no_rows(spark):
    assert line_dedup.duplicate_lines(frame(spark, [])).count() == 0
