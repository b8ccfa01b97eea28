"""Near-duplicate lines across a corpus: MinHash bands, exact Jaccard check, distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from orbweave.llm import minhash
from orbweave.llm.frames import id_filter, may_contain, slices
from orbweave.llm.linking import colliding, connect, one_of_each, parity
from orbweave.sinks.work import save

#: Lines are near copies when their sets of 8-character shingles have a Jaccard similarity of 0.8 or more.
#: Ten bands of four rows find a pair at exactly 0.8 with a probability of 0.995, one at 0.9 almost surely.
SHINGLE_CHARS, ROWS, BANDS, PERCENT = 8, 4, 10, 80


def _line_hashes(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole line; a line owns its characters and the line feed."""
    position = np.arange(len(chars)) - np.repeat(starts, lengths + 1)
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, 0x9E3779B97F4A7C15, dtype=np.uint64))
    return minhash.mix(np.add.reduceat((chars + np.uint64(1)) * powers[position], starts)).view(np.int64)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        hashes, firsts, lengths = minhash.line_shingles(texts, SHINGLE_CHARS)
        chars = minhash.code_points("\n".join(texts) + "\n")
        starts = np.concatenate(([0], np.cumsum(lengths[:-1] + 1)))
        ids = _line_hashes(chars, starts, lengths)
        blank = np.array([not line.strip() for text in texts for line in text.split("\n")])
        per_text = np.array([text.count("\n") + 1 for text in texts])
        row = np.repeat(np.arange(len(texts)), per_text)
        number = np.arange(len(row)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        _, first_seen = np.unique(ids, return_index=True)
        new = np.zeros(len(ids), dtype=bool)
        new[first_seen] = True
        new &= ~blank
        keys = minhash.band_keys(minhash.signatures(hashes, firsts, ROWS * BANDS), ROWS)
        offsets = np.concatenate(([0], np.cumsum(new))) * BANDS
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row_id").take(pa.array(row)),
                batch.column("doc_id").take(pa.array(row)),
                pa.array(number, pa.int32()),
                pa.array(ids, pa.int64(), mask=blank),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[new].ravel(), pa.int64())),
            ],
            ["row_id", "doc_id", "line_no", "line_id", "bands"],
        )


def _shingle_sets(lines: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each line, as sorted 64-bit hashes."""
    hashes, firsts, _ = minhash.line_shingles(lines, SHINGLE_CHARS)
    return [minhash.distinct(part) for part in np.split(hashes, firsts[1:])]


def similar_lines(left: list[str], right: list[str]) -> list[bool]:
    """Whether the sets of each pair of lines overlap enough, by all their shingles."""
    found = []
    for a, b in zip(_shingle_sets(left), _shingle_sets(right)):
        both = np.sort(np.concatenate((a, b)), kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        found.append(100 * common >= PERCENT * (len(both) - common))
    return found


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "left"):
        keep = similar_lines(batch.column("left").to_pylist(), batch.column("right").to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(keep, pa.bool_())], ["a", "b", "linked"])


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Text, size and parity bits of each line id: a second scan passes on only the lines that the ids may name."""
    wanted = docs.sparkSession.sparkContext.broadcast(id_filter(ids))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            chars = minhash.code_points("\n".join(texts) + "\n")
            ends = np.flatnonzero(chars == 10)
            starts = np.concatenate(([0], ends[:-1] + 1))
            found, first_seen = np.unique(_line_hashes(chars, starts, ends - starts), return_index=True)
            hit = may_contain(wanted.value, found)
            lines = [line for text in texts for line in text.split("\n")]
            picked = [lines[i] for i in first_seen[hit]]
            if not picked:
                continue
            sets = _shingle_sets(picked)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found[hit], pa.int64()),
                    pa.array([len(members) for members in sets], pa.int64()),
                    pa.array([parity(members) for members in sets], pa.list_(pa.int64())),
                    pa.array(picked, pa.string()),
                ],
                ["id", "size", "parity", "content"],
            )

    return one_of_each(docs.select("text").mapInArrow(pick, "id long, size long, parity array<long>, content string"))


def duplicate_lines(docs: DataFrame) -> DataFrame:
    """One row for each line of each text, with the line that stays for its group of near copies.

    `docs` has doc_id, text and row_id, a number that no two rows share. Lines end at line feeds and count from 0;
    a null text is one empty line. Returns row_id, doc_id, line_no, keep_doc_id, keep_row_id, keep_line_no,
    group_size (lines in the group) and kept. The line with the smallest doc_id, then row_id, then line_no stays;
    a null doc_id comes first. A blank line is in no group and always stays, as it only separates paragraphs.
    Groups are connected components: all copies of a line and all lines linked to it by near copies.
    """
    lines = save(
        docs.select("row_id", "doc_id", "text").mapInArrow(
            _index, "row_id long, doc_id long, line_no int, line_id long, bands array<long>"
        ),
        "lines",
    )
    members = save(colliding(lines.select(F.col("line_id").alias("id"), F.col("bands").alias("keys")), "id"), "members")
    texts = save(_texts_of(docs, members.select("id").distinct()), "texts")
    found = connect(
        members.join(texts.drop("content"), "id"), lambda ids: texts.select("id", "content"), lambda pairs: pairs.mapInArrow(_verify, "a long, b long, linked boolean"), PERCENT
    )
    grouped = lines.drop("bands").join(found.withColumnRenamed("id", "line_id"), "line_id", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "line_id")).drop("line_id")
    place = F.struct("doc_id", "row_id", "line_no")
    keepers = grouped.where("root is not null").groupBy("root").agg(F.min(place).alias("keep"), F.count("*").alias("n"))
    own = F.col("root").isNull()
    return grouped.join(keepers, "root", "left").select(
        "row_id",
        "doc_id",
        "line_no",
        F.when(own, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_doc_id"),
        F.when(own, F.col("row_id")).otherwise(F.col("keep.row_id")).alias("keep_row_id"),
        F.when(own, F.col("line_no")).otherwise(F.col("keep.line_no")).alias("keep_line_no"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        (own | ((F.col("keep.row_id") == F.col("row_id")) & (F.col("keep.line_no") == F.col("line_no")))).alias("kept"),
    )


def without_duplicate_lines(docs: DataFrame) -> DataFrame:
    """The documents with each repeated line removed but for its one kept place; columns stay as they are.

    A document that loses its last non-blank line is left out; one that had none before stays unchanged. `n_chars`,
    where there is such a column, is counted anew.
    """
    tagged = save(docs.withColumn("__row", F.monotonically_increasing_id()), "tagged")
    lines = duplicate_lines(tagged.select(F.col("__row").alias("row_id"), "doc_id", "text"))
    dropped = lines.where(~F.col("kept")).groupBy(F.col("row_id").alias("__row")).agg(F.collect_list("line_no").alias("__gone"))
    left = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("__gone", i))
    changed = F.col("__gone").isNotNull()
    cleaned = tagged.join(dropped, "__row", "left").withColumn(
        "text", F.when(changed, F.array_join(left, "\n")).otherwise(F.col("text"))
    )
    if "n_chars" in docs.columns:
        count = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(changed, count).otherwise(F.col("n_chars")))
    return cleaned.where(~changed | F.col("text").rlike(r"\S")).select(*docs.columns)
