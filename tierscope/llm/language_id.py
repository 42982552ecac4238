"""Language identification by averaged subword embeddings and a linear softmax.

Every run of three or four bytes of a text is hashed to an embedding; their
average goes through a linear layer.  Embeddings and layer are trained
together by stochastic gradient descent.  As both steps are linear, a text is
scored by averaging one row of class scores for each subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.llm.text_arrays import WordHasher, byte_blocks

BUCKETS = 1 << 14
WIDTHS = (3, 4)
DIMENSIONS = 16
#: Training reads at most about this many documents of each language, chosen by hash.
SAMPLE_DOCUMENTS = 1_200
#: Share of correctly labelled documents, kept out of training, that may be rejected.
REJECTED_SHARE = 0.001
EPOCHS, BATCH, RATE = 12, 32, 0.5
#: Bytes of text scored together; every byte takes one row of scores per width.
BLOCK_BYTES = 1 << 18


class Subwords:
    """Hashed subwords of byte blocks; white space of any kind and length counts as it stands, A-Z lowered."""

    def __init__(self) -> None:
        hasher = WordHasher()
        self.values = np.where(hasher.gap, 32, hasher.letters).astype(np.uint32)

    def buckets(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each width: the bucket of the subword at every byte, and whether it lies inside its text."""
        values = np.concatenate([self.values[data], np.full(max(WIDTHS), 32, np.uint32)])
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        for width in WIDTHS:
            code = np.full(len(data), width, dtype=np.uint32)
            for k in range(width):
                code = (code ^ values[k : len(data) + k]) * np.uint32(0x9E3779B1)
            yield (code >> np.uint32(18)).astype(np.int64), left >= width


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # of each bucket for each language
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def chances(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        scaled = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return scaled / scaled.sum(axis=1, keepdims=True)

    def logits(self, subwords: Subwords, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums, counts = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        held = np.flatnonzero(np.diff(offsets))
        if len(held):
            for buckets, inside in subwords.buckets(data, offsets):
                rows = self.scores[np.where(inside, buckets, BUCKETS)]
                sums[held] += np.add.reduceat(rows, offsets[:-1][held], axis=0)
                counts[held] += np.add.reduceat(inside, offsets[:-1][held], dtype=np.int64)
        return sums / np.maximum(counts, 1)[:, None] + self.bias


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subword counts of each text: the buckets in use and their shares."""
    subwords = Subwords()
    for batch in batches:
        used, shares = [], []
        for _, data, offsets in byte_blocks(batch.column(1), BLOCK_BYTES):
            found = list(subwords.buckets(data, offsets))
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                counts = sum(np.bincount(buckets[a:b][inside[a:b]], minlength=BUCKETS) for buckets, inside in found)
                at = np.flatnonzero(counts)
                used.append(at.astype(np.int32))
                shares.append((counts[at] / max(counts.sum(), 1)).astype(np.float32))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(used, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], names=["lang", "used", "shares"])


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit the model on a bounded sample of labelled rows; None if there is none.

    A fifth of the sample is kept out to choose the temperature that makes the
    scores true probabilities, and the score below which a text is rejected.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {row[lang_col]: row["count"] for row in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return None
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_DOCUMENTS / n))))
    drawn = F.pmod(F.xxhash64(F.lit("language"), id_col), F.lit(1_000_000)) < F.element_at(shares, F.col(lang_col)) * 1_000_000
    sample = labelled.where(drawn).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = sample.mapInArrow(_histograms, "lang string, used array<int>, shares array<float>").toArrow()
    return fit(rows.column("lang").to_pylist(), [x.values.to_numpy() for x in rows.column("used")], [x.values.to_numpy() for x in rows.column("shares")])


def fit(labels: list[str], used: list[np.ndarray], shares: list[np.ndarray]) -> LanguageModel:
    """Stochastic gradient descent on texts given as sparse subword shares."""
    languages = sorted(set(labels))
    wanted = np.array([languages.index(x) for x in labels])
    random = np.random.default_rng(0)
    order = random.permutation(len(labels))
    kept_out, learnt = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = random.standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS**0.5
    layer = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    scale = 20.0  # averages of many embeddings are short

    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for start in range(0, len(learnt), BATCH):
            batch = random.choice(learnt, BATCH)
            texts = np.zeros((BATCH, BUCKETS), dtype=np.float32)
            for k, row in enumerate(batch):
                texts[k, used[row]] = shares[row] * scale
            means = texts @ embeddings
            logits = means @ layer + bias
            chances = np.exp(logits - logits.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            chances[np.arange(BATCH), wanted[batch]] -= 1
            chances /= BATCH
            embeddings -= rate * (texts.T @ (chances @ layer.T))
            layer -= rate * (means.T @ chances)
            bias -= rate * chances.sum(axis=0)

    scores = np.concatenate([embeddings @ layer * scale, np.zeros((1, len(languages)))]).astype(np.float32)
    model = LanguageModel(languages, scores, bias)
    if len(kept_out):
        logits = np.array([shares[k] @ scores[used[k]] for k in kept_out]) + bias
        right = np.arange(len(kept_out)), wanted[kept_out]

        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(np.maximum(model.chances(logits)[right], 1e-12)).mean()

        model.temperature = min(np.geomspace(0.05, 5, 41), key=loss)
        chances = model.chances(logits)
        sure = chances.max(axis=1)[chances.argmax(axis=1) == right[1]]
        model.threshold = min(float(np.quantile(sure, REJECTED_SHARE)), 0.5) if len(sure) else 0.0
    return model


def identify_languages(docs: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predict the language of every text from the text alone.

    Learns from the rows where `learn_from` holds (by default all) and a
    language is given.  Returns the columns of `docs` and lang_pred, score (0
    to 1) and accepted.  Null texts and texts without a letter, and all texts
    if nothing could be learnt, are `und` with score 0 and not accepted.
    """
    model = train(docs.where(learn_from) if learn_from is not None else docs, id_col, text_col, lang_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords()
        for batch in batches:
            names, scores = ["und"] * len(batch), np.zeros(len(batch))
            letters = batch.column(1).to_pylist()
            for first, data, offsets in byte_blocks(batch.column(0).field(text_at), BLOCK_BYTES) if model else ():
                chances = model.chances(model.logits(subwords, data, offsets))
                for k, (best, chance) in enumerate(zip(chances.argmax(axis=1), chances.max(axis=1), strict=True), first):
                    if letters[k]:
                        names[k], scores[k] = model.languages[best], chance
            accepted = (scores >= (model.threshold if model else 0)) & np.array([n != "und" for n in names], dtype=bool)
            yield pa.RecordBatch.from_arrays([*batch.column(0).flatten(), pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)], names=[*passed, "lang_pred", "score", "accepted"])

    # Columns are renamed on the way through Python, so that names may clash or repeat.
    passed = [f"c{k}" for k in range(len(docs.columns))]
    kinds = ", ".join(f"{name} {field.dataType.simpleString()}" for name, field in zip(passed, docs.schema.fields, strict=True))
    renamed = docs.toDF(*passed)
    text_at = docs.columns.index(text_col)
    text = F.col(passed[text_at])
    scored = renamed.select(F.struct(*passed).alias("row"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letter")).mapInArrow(run, f"{kinds}, lang_pred string, score double, accepted boolean")
    return scored.toDF(*docs.columns, "lang_pred", "score", "accepted")
