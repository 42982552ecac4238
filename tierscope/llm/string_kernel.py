"""Toxicity of texts by a support vector machine with a gapped subsequence kernel.

The kernel of two strings counts the sets of four characters that both contain
in order, each set weighted down for every character skipped.  An insult
therefore stays close to itself when characters are put into it.  Strings are
short windows of a sentence, and a text is as toxic as its worst window.

The machine works on Nyström features: kernels with a set of landmark strings.
Its decision is then a weighted sum of kernels with landmarks, and so a sum of
one weight for each gapped run of the window, which is how texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.llm.components import broadcast_if_small
from tierscope.llm.text_arrays import WordHasher, byte_blocks

#: Weight of a gapped run (four characters in order) for each character skipped.
DECAY = 0.7
#: Runs are hashed to this many weights (the upper 20 of 32 bits).
CELLS = 1 << 20
#: Bytes of a window.
WINDOW = 10
#: All distances between the four characters of a run that fit into a window.
GAPS = tuple(gap for gap in product(range(1, WINDOW - 2), repeat=3) if sum(gap) < WINDOW)
SIGNS = 64
#: Windows scored together, few enough for the processor's cache.
_TOGETHER = 1 << 15
#: Training reads about this many labelled documents of each kind.
SAMPLE_DOCUMENTS = 1_500
#: They are read in stretches of so many bytes: whole, or if they have more stretches, in so many from all over the text.
SAMPLE_BYTES, STRETCHES = 8_192, 16
LANDMARKS = 400
#: Bytes of a landmark.
LANDMARK_BYTES = 6
#: Times that the worst window of each text is chosen anew.
ROUNDS = 4
#: Weight of the squared length of the machine's direction.
PENALTY = 3e-3
#: Windows that a clean text gives to each round.
PARTS = 6


def _signs() -> np.ndarray:
    """The sign (0 to 63) of each byte: letters, digits as one, UTF-8 bytes spread over the rest, all else 0."""
    hasher = WordHasher()
    signs = np.zeros(256, dtype=np.uint32)
    lowered = hasher.letters
    letters = (lowered >= 97) & (lowered <= 122)
    signs[letters] = lowered[letters] - 96
    signs[48:58] = 27
    signs[128:192] = 28 + np.arange(64) % 35
    signs[192:] = 63
    return signs


def gapped_runs(signs: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Cells of the gapped runs that begin at each place of the last axis and end on it, for every gap, with the gap's length."""
    # The hash of a run is a sum of one term for each character, so runs share the sums of their first characters.
    terms = [signs * np.uint32(0x9E3779B1 * SIGNS**k & 0xFFFFFFFF) for k in (3, 2, 1, 0)]
    length = signs.shape[-1]
    ends: tuple[int, ...] = ()
    sums = [terms[0]] * 3
    for gap in GAPS:
        if sum(gap) < length:
            steps = (gap[0], gap[0] + gap[1], sum(gap))
            for k in range(2):
                if ends[: k + 1] != steps[: k + 1]:
                    sums[k + 1] = sums[k][..., : length - steps[k]] + terms[k + 1][..., steps[k] :]
                    ends = steps[: k + 1]
            yield sums[2][..., : length - steps[2]] + terms[3][..., steps[2] :] >> np.uint32(12), steps[2]


def window_scores(signs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of all gapped runs in the window that begins at each position."""
    out = np.zeros(len(signs))
    for begin in range(0, len(signs), _TOGETHER):
        part = signs[begin : begin + _TOGETHER + WINDOW - 1]
        own = np.zeros((WINDOW, len(part)))
        for cells, length in gapped_runs(part):
            own[length, : len(cells)] += weights.take(cells.astype(np.intp), mode="wrap")  # faster than with a check of bounds
        size = min(_TOGETHER, len(signs) - begin)
        for length in range(3, WINDOW):
            sums = np.concatenate([[0], np.cumsum(own[length])])
            ends = np.minimum(np.arange(size) + WINDOW - length, len(part))
            out[begin : begin + size] += DECAY ** (length - 3) * (sums[ends] - sums[:size])
    return out


@dataclass
class KernelMachine:
    weights: np.ndarray  # of every cell
    slope: float = 0.0
    offset: float = -3.0

    def worst(self, signs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Highest window score of each text; 0 for an empty one."""
        out = np.zeros(len(offsets) - 1)
        held = np.flatnonzero(np.diff(offsets))
        if len(held):
            out[held] = np.maximum.reduceat(window_scores(signs, self.weights), offsets[:-1][held])
        return out

    def chances(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _feature_rows(windows: np.ndarray, columns: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Kernels of windows (rows of signs) with the landmarks, from the landmarks' own runs."""
    out = np.zeros((len(windows), kernel.shape[1]), dtype=np.float32)
    for cells, length in gapped_runs(windows):
        for column in columns[cells].T:
            held = np.flatnonzero(column < len(kernel) - 1)
            out[held] += np.float32(DECAY ** (length - 3)) * kernel[column[held]]
    return out


def _choose_landmarks(texts: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings found in too many toxic documents to be chance, and usual ones; with the proof for each."""
    powers = SIGNS ** np.arange(LANDMARK_BYTES)
    found = [np.unique(np.lib.stride_tricks.sliding_window_view(t.astype(np.int64), LANDMARK_BYTES) @ powers) if len(t) >= LANDMARK_BYTES else np.zeros(0, np.int64) for t in texts]
    codes, at = np.unique(np.concatenate(found), return_inverse=True)
    kind = np.repeat(toxic, [len(f) for f in found])
    bad, all_of = np.bincount(at, kind, len(codes)), np.bincount(at, minlength=len(codes))
    usual_share, share = toxic.mean(), np.clip(bad / all_of, 1e-9, 1 - 1e-9)
    # Divergence of a string's toxic share from the usual one; among so many strings, chance alone reaches the first term.
    proof = all_of * (share * np.log(share / usual_share) + (1 - share) * np.log((1 - share) / (1 - usual_share)))
    proof = np.where(share > usual_share, proof - np.log(len(codes)) - 3, 0)
    best = np.argsort(-proof, kind="stable")[: LANDMARKS // 2]
    best = best[proof[best] > 0]
    usual = np.random.default_rng(1).choice(len(codes), min(LANDMARKS // 2, len(codes)), replace=False, p=all_of / all_of.sum())
    chosen = np.unique(np.concatenate([best, usual]))
    return (codes[chosen][:, None] // powers % SIGNS).astype(np.uint32), np.maximum(proof[chosen], 0)


def fit(texts: list[bytes], toxic: np.ndarray) -> KernelMachine:
    """Train on labelled texts; in each round a text stands for its highest scoring window."""
    if not toxic.any() or toxic.all():
        return KernelMachine(np.zeros(CELLS, np.float32), 0.0, 3.0 if len(toxic) and toxic.all() else -3.0)
    table = _signs()
    signs = [table[np.frombuffer(t, dtype=np.uint8)] for t in texts]
    random = np.random.default_rng(0)
    calibrating = random.random(len(texts)) < 0.25
    landmarks, proof = _choose_landmarks([s for s, c in zip(signs, calibrating, strict=True) if not c], toxic[~calibrating])

    # Each landmark's runs; all other runs share an empty row.
    codes, values, owner = [], [], []
    for cells, length in gapped_runs(landmarks):
        codes.append(cells.ravel())
        values.append(np.full(cells.size, DECAY ** (length - 3), np.float32))
        owner.append(np.repeat(np.arange(len(landmarks)), cells.shape[1]))
    codes, values, owner = map(np.concatenate, (codes, values, owner))
    used, row = np.unique(codes, return_inverse=True)
    kernel = np.zeros((len(used) + 1, len(landmarks)), dtype=np.float32)
    np.add.at(kernel, (row, owner), values)
    lengths = np.sqrt((kernel**2).sum(axis=0))
    kernel /= np.maximum(lengths, 1e-6)
    columns = np.full(CELLS, len(used))
    columns[used] = np.arange(len(used))

    # Nyström: features whose inner products are kernels, K(x, L) K(L, L)^(-1/2).
    values, vectors = np.linalg.eigh((kernel.T @ kernel).astype(np.float64))
    held = values > 1e-4 * values.max()
    root = (vectors[:, held] / np.sqrt(values[held])).astype(np.float32)

    offsets = np.cumsum([0, *map(len, signs)])
    joined = np.concatenate([*signs, np.zeros(WINDOW, dtype=np.uint32)])
    machine = KernelMachine(np.zeros(CELLS, np.float32))
    machine.weights[used] = kernel[:-1] @ np.sqrt(proof)
    clean = np.zeros((0, root.shape[1]), dtype=np.float32)
    bias = 0.0
    for _ in range(ROUNDS):
        at: dict[bool, list[int]] = {True: [], False: []}
        for begin, text, bad, left_out in zip(offsets, signs, toxic, calibrating, strict=False):
            if len(text) and not left_out:
                scores = window_scores(text, machine.weights)
                if bad:
                    at[True].append(begin + scores.argmax())
                else:  # the worst window of each part, so that harmless ones are learnt as well
                    cuts = np.unique(np.linspace(0, len(text), PARTS, endpoint=False, dtype=int))
                    at[False] += [begin + a + scores[a:b].argmax() for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
        toxic_rows, clean_rows = (
            _feature_rows(joined[np.array(places, dtype=int)[:, None] + np.arange(WINDOW)], columns, kernel) @ root for places in (at[True], at[False])
        )
        # Windows of clean texts stay in the training set; those of toxic texts are chosen anew.
        clean = np.concatenate([clean, clean_rows])
        x = np.concatenate([toxic_rows, clean])
        direction, bias = _hinge(x, np.where(np.arange(len(x)) < len(toxic_rows), 1.0, -1.0))
        machine.weights[:] = 0
        machine.weights[used] = kernel[:-1] @ (root @ direction)
    worst = np.array([machine.worst(text, np.array([0, len(text)]))[0] for text in signs])
    machine.slope, machine.offset = _calibrate(worst[calibrating], toxic[calibrating], -bias)
    return machine


def _hinge(x: np.ndarray, y: np.ndarray, steps: int = 250, penalty: float = PENALTY) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss, both kinds weighing the same, by accelerated gradient steps."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    x = np.concatenate([x, np.ones((len(x), 1), dtype=x.dtype)], axis=1)
    y, share = y.astype(x.dtype), share.astype(x.dtype)
    step = x.dtype.type(1 / (2.01 * np.linalg.eigvalsh((x * share[:, None]).T @ x).max() + penalty))
    w = previous = np.zeros(x.shape[1], dtype=x.dtype)
    for k in range(steps):
        ahead = w + x.dtype.type(k / (k + 3)) * (w - previous)
        slack = np.maximum(1 - y * (x @ ahead), 0)
        previous, w = w, ahead - step * (x.dtype.type(penalty) * ahead - 2 * (x.T @ (share * slack * y)))
    return w[:-1], float(w[-1])


def _calibrate(worst: np.ndarray, toxic: np.ndarray, boundary: float) -> tuple[float, float]:
    """Slope and offset of a logistic curve through window scores of texts kept out of training."""
    if not toxic.any() or toxic.all():
        return 4.0, -4.0 * boundary
    # Targets short of 0 and 1 keep the curve finite where the kinds are apart.
    target = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    centre, spread = worst.mean(), max(worst.std(), 1e-9)
    x = np.stack([(worst - centre) / spread, np.ones(len(worst))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * w)
    return float(w[0] / spread), float(w[1] - w[0] * centre / spread)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Score every text from 0 to 1: how likely its label is 1.

    `labels` holds id_col and label_col for the documents to learn from.
    Returns id_col and score, one row per input row.  Null texts count as
    empty; both get the score of a text without any toxic window.  Without
    labels of both kinds all scores are equal.  Other columns are not read.
    """
    told = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("of")).agg(F.max(F.col(label_col).cast("int")).alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in told.groupBy("toxic").count().collect()}
    drawn = F.pmod(F.xxhash64(F.lit("toxicity"), "of"), F.lit(1_000_000)) / 1_000_000
    sample = told.where(drawn < F.when(F.col("toxic") > 0, SAMPLE_DOCUMENTS / max(sizes.get(1, 0), 1)).otherwise(SAMPLE_DOCUMENTS / max(sizes.get(0, 0), 1)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    size = F.octet_length("text")
    apart = F.greatest(F.lit(SAMPLE_BYTES), F.ceil((size - SAMPLE_BYTES) / (STRETCHES - 1)).cast("int"))
    stretches = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), lambda k: F.substring(F.col("text").cast("binary"), k * apart + 1, F.lit(SAMPLE_BYTES)))
    stretch = F.when(size <= STRETCHES * SAMPLE_BYTES, F.col("text").cast("binary")).otherwise(F.aggregate(stretches, F.lit(b""), lambda a, b: F.concat(a, b))).alias("text")
    rows = texts.join(broadcast_if_small(sample), F.col("id") == F.col("of")).select(stretch, "toxic").toArrow()
    machine = fit(rows.column("text").to_pylist(), rows.column("toxic").to_numpy() > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _signs()
        for batch in batches:
            worst = [machine.worst(table[data], offsets) for _, data, offsets in byte_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(machine.chances(np.concatenate(worst or [np.zeros(0)])))], names=["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)

