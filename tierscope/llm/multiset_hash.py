"""Order-independent document fingerprints that can be updated piece by piece.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, lane by lane modulo a power of two.  Adding or
taking away a paragraph therefore adds or subtracts one vector, and the order
of paragraphs does not matter.

A vector has two parts.  Exact lanes (modulo 2**64) are random numbers drawn
from the whole paragraph and decide equality.  Likeness lanes (modulo 2**32)
sum a +1 or -1 for each run of words in the paragraph; the squared length of
the difference of two documents' lanes estimates how many runs they do not
share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.llm.text_arrays import WordHasher, byte_blocks, mix, shingles

EXACT_LANES = 4
LIKENESS_LANES = 128
RUN_WORDS = 3
_NEWLINE = 0x0A


def _draws(keys: np.ndarray, lanes: int) -> np.ndarray:
    """`lanes` independent 64-bit numbers for each key."""
    return mix(keys[:, None] + np.arange(1, lanes + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the rows of `values` between consecutive starts; an empty range gives zeros."""
    out = np.zeros((len(first) - 1, values.shape[1]), dtype=values.dtype)
    held = np.flatnonzero(np.diff(first))
    if len(held):
        out[held] = np.add.reduceat(values, first[:-1][held], axis=0)
    return out


class ParagraphVectors:
    """Fingerprint lanes of the texts of an Arrow array: an exact and a likeness matrix."""

    def __init__(self) -> None:
        self.hasher = WordHasher()
        self.hasher.letters = np.arange(256, dtype=np.uint8)  # case counts

    def lanes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        exact, likeness = [np.zeros((0, EXACT_LANES), np.uint64)], [np.zeros((0, LIKENESS_LANES), np.int32)]
        for _, data, offsets in byte_blocks(texts, 1 << 19):
            # Paragraphs are the stretches between line breaks; a text with k breaks has k + 1.
            breaks = np.flatnonzero(data == _NEWLINE)
            texts_before = np.searchsorted(offsets, breaks, side="right")
            first = np.arange(len(offsets) - 1) + np.searchsorted(breaks, offsets[:-1])
            begins = np.zeros(len(first) + len(breaks), dtype=np.int64)
            begins[first] = offsets[:-1]
            begins[np.arange(len(breaks)) + texts_before] = breaks + 1
            ends = np.append(begins[1:], len(data))
            last_of_text = np.append(first[1:], len(begins)) - 1
            closed = np.ones(len(begins), dtype=np.int64)
            closed[last_of_text] = 0
            keys = self.hasher.hashes(data, begins, np.maximum(ends - closed, begins))
            exact.append(_sums(_draws(keys, EXACT_LANES), np.append(first, len(begins))))

            words, starts = self.hasher.words(data, np.append(begins, len(data)))
            runs, run_first = shingles(words, starts, RUN_WORDS)
            bits = np.unpackbits(_draws(runs, LIKENESS_LANES // 64).view(np.uint8).reshape(len(runs), LIKENESS_LANES // 8), axis=1)
            first_run = run_first[np.append(first, len(begins))]
            ones = _sums_of_bits(bits, first_run)
            likeness.append((2 * ones - np.diff(first_run)[:, None]).astype(np.int32))
        return np.concatenate(exact), np.concatenate(likeness)


def _sums_of_bits(bits: np.ndarray, first: np.ndarray) -> np.ndarray:
    out = np.zeros((len(first) - 1, bits.shape[1]), dtype=np.int64)
    for k in range(len(out)):
        if first[k] < first[k + 1]:
            out[k] = bits[first[k] : first[k + 1]].sum(axis=0, dtype=np.int32)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of word runs that two documents have in common, from their likeness lanes (0 to 1)."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    apart, whole = ((a - b) ** 2).sum(axis=1), (a**2).sum(axis=1) + (b**2).sum(axis=1)
    return np.where(whole > 0, np.clip(1 - apart / np.maximum(whole, 1), 0, 1), 1.0)


def _hex(exact: np.ndarray, likeness: np.ndarray) -> pa.Array:
    rows = np.concatenate([exact.view(np.uint8).reshape(len(exact), 8 * EXACT_LANES), likeness.view(np.uint8).reshape(len(likeness), 4 * LIKENESS_LANES)], axis=1)
    return pa.array([row.tobytes().hex() for row in rows], pa.string())


def compare_texts(pairs: DataFrame) -> DataFrame:
    """Fingerprint three texts of each row and compare them.

    `pairs` has the columns id, text, edited and next; the result has id,
    fingerprint, edited_fingerprint, near_edited and near_next.  Null counts
    as the empty text, which has one empty paragraph; two texts without any
    words have likeness 1, and likeness 0 to a text with words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = ParagraphVectors()
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                (exact, own), (edited_exact, edited), (_, following) = (vectors.lanes(part.column(k)) for k in (1, 2, 3))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), _hex(exact, own), _hex(edited_exact, edited), pa.array(likeness(own, edited)), pa.array(likeness(own, following))],
                    names=["id", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    kind = pairs.schema["id"].dataType.simpleString()
    return pairs.select("id", "text", "edited", "next").mapInArrow(run, f"id {kind}, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def with_next_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document beside the next one in descending order of id; the first follows the last.

    Returns id, text and next.  Null texts count as empty, null ids come last
    and repeated ids are ordered by text.  The ids are cut into ranges that
    begin at existing ids; the documents at a range's head are also sent to
    the range before it, so each text moves once and no task holds them all.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    heads = rows.agg(F.percentile_approx("id", [k / parts for k in range(1, parts + 1)], 100 * parts).alias("heads"), F.max("id").alias("top")).first()
    heads = sorted({*(heads["heads"] or []), heads["top"]} - {None}, reverse=True)
    # Range k holds the ids from its head down to just above the next head; null ids are in the last.
    ranges = F.size(F.filter(F.lit(heads) if heads else F.array().cast("array<bigint>"), lambda head: head >= F.col("id"))) - 1
    last = max(len(heads) - 1, 0)
    placed = rows.withColumn("range", F.when(F.col("id").isNull(), last).otherwise(ranges))
    before = F.when(F.col("range") == 0, last).otherwise(F.col("range") - 1)
    head = F.col("id").isin(heads) if heads else F.col("id").isNull()
    placed = placed.withColumn("copy", F.explode(F.when(head, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    placed = placed.withColumn("range", F.when(F.col("copy"), before).otherwise(F.col("range")))
    order = Window.partitionBy("range").orderBy("copy", F.desc_nulls_last("id"), "text")
    return placed.withColumn("next", F.lead("text").over(order)).where(~F.col("copy")).select("id", "text", "next")


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every document: id_col and fingerprint (hexadecimal lanes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = ParagraphVectors()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _hex(*vectors.lanes(batch.column(1)))], names=[id_col, "fingerprint"])

    return docs.select(id_col, F.col(text_col)).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fingerprint string")


def combine(fingerprint: str, other: str, sign: int = 1) -> str:
    """Add (sign 1) or take away (sign -1) the paragraphs behind another fingerprint."""
    cut = EXACT_LANES * 16
    parts = []
    for kind, a, b in ((np.uint64, fingerprint[:cut], other[:cut]), (np.uint32, fingerprint[cut:], other[cut:])):
        x, y = (np.frombuffer(bytes.fromhex(h), dtype=kind) for h in (a, b))
        parts.append((x + y if sign > 0 else x - y).tobytes().hex())
    return "".join(parts)
