"""Rank a corpus for a set of queries, with sketches that tell which texts need an exact score.

What a term adds to a text's score is its impact.  The impacts of a text are
folded into a short row of numbers: terms are hashed to places, and each place
keeps the largest impact.  One matrix product of such rows with the places of
all queries bounds every score from above.  For each query, the texts of a
block are then scored exactly in the order of their bounds, until no bound
reaches the last place of the ranking found so far.

Each task keeps the best texts that it has met for every query, so what it holds
and returns does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.llm.text_arrays import WordHasher, byte_blocks

#: Places of a sketch.
PLACES = 1024
#: Bytes of text that are bounded together.
BLOCK_BYTES = 4 << 20
#: Queries with up to this many bytes of text are looked up together; more take several passes over the corpus.
QUERY_BYTES = 4 << 20
#: Texts that are scored exactly before the bounds are looked at again.
STEP = 64


def term_hasher() -> WordHasher:
    """Terms are runs of digits, letters and characters beyond ASCII, A-Z lowered."""
    hasher = WordHasher()
    hasher.gap = np.ones(256, dtype=bool)
    hasher.gap[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
    return hasher


@dataclass
class Queries:
    """A block of queries: the hashes of all their terms in order, and which of these each query has."""

    ids: list
    terms: np.ndarray
    members: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Queries:
        hasher, found = term_hasher(), []
        for _, data, offsets in byte_blocks(pa.array(texts, pa.string())):
            terms, first = hasher.words(data, offsets)
            found += [np.unique(terms[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
        return cls(ids, terms, [np.searchsorted(terms, x) for x in found])

    def occurrences(self, terms: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and frequency of each term of these queries that occurs in a block of texts, in this order."""
        if not len(self.terms):
            return (np.zeros(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == terms)
        pairs, n = np.unique((np.searchsorted(first, hit, side="right") - 1) * len(self.terms) + at[hit], return_counts=True)
        return pairs // len(self.terms), pairs % len(self.terms), n


@dataclass
class Weights:
    """What a score takes from the whole corpus: texts with terms, all their terms, and a weight for each query term."""

    texts: int
    length: int
    terms: np.ndarray

    def impacts(self, term: np.ndarray, frequency: np.ndarray, text_length: np.ndarray) -> np.ndarray:
        """What each occurring term adds to its text's score; frequent terms and long texts count for less."""
        relative = 50 + 50 * text_length * self.texts // max(self.length, 1)
        return self.terms[term] * (1_000_000_000 * frequency // (1000 * frequency + 20 * relative))


def _count(queries: Queries):
    """Partial sums over texts: rows of term number and texts that hold it; -1 counts texts with terms, -2 their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, holding, texts, length = term_hasher(), np.zeros(len(queries.terms), np.int64), 0, 0
        for batch in batches:
            for _, data, offsets in byte_blocks(batch.column(0)):
                terms, first = hasher.words(data, offsets)
                holding += np.bincount(queries.occurrences(terms, first)[1], minlength=len(holding))
                texts += int(np.count_nonzero(np.diff(first)))
                length += len(terms)
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-1, -2], held])), pa.array(np.concatenate([[texts, length], holding[held]]))], names=["term", "n"])

    return run


def weigh(texts: DataFrame, queries: Queries) -> Weights:
    """Count over a one-column table of texts what the weights of the query terms need."""
    counts = {row["term"]: row["n"] for row in texts.mapInArrow(_count(queries), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()}
    total = counts.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * total + 2) / (2 * counts.get(k, 0) + 1))) for k in range(len(queries.terms))]
    return Weights(total, counts.get(-2, 0), np.array(weights, dtype=np.int64))


class Rankings:
    """The best texts so far for each query of a block: score and id, best first, at most `most` of them."""

    def __init__(self, queries: Queries, weights: Weights, most: int, places: int) -> None:
        self.queries, self.weights, self.most = queries, weights, most
        self.best = [np.zeros((2, 0), np.int64)] * len(queries.members)
        self.places = (queries.terms % np.uint64(places)).astype(np.int64)
        self.lookup = np.zeros((places, len(queries.members)))
        for k, members in enumerate(queries.members):
            np.add.at(self.lookup[:, k], self.places[members], 1)

    def least(self, query: int) -> int:
        """The lowest score that may still enter a ranking."""
        best = self.best[query]
        return int(best[0, -1]) if best.shape[1] == self.most else 1

    def add(self, ids: np.ndarray, terms: np.ndarray, first: np.ndarray) -> None:
        """Rank a block of texts, given their ids, the hashes of their terms and where each text's terms begin."""
        text, term, n = self.queries.occurrences(terms, first)
        impact = self.weights.impacts(term, n, np.diff(first)[text])
        sketch = np.zeros((len(ids), len(self.lookup)))
        np.maximum.at(sketch, (text, self.places[term]), impact)
        # Whole numbers far below 2**53, so that the bounds are exact sums.
        bounds = sketch @ self.lookup
        pairs = text * len(self.queries.terms) + term
        for query, members in enumerate(self.queries.members):
            bound = bounds[:, query]
            waiting = np.flatnonzero(bound >= self.least(query))
            waiting = waiting[np.argsort(-bound[waiting], kind="stable")]
            while len(waiting):
                self._keep(query, ids[waiting[:STEP]], self._scores(waiting[:STEP], members, pairs, impact))
                waiting = waiting[STEP:]
                waiting = waiting[: np.searchsorted(-bound[waiting], -self.least(query), side="right")]

    def _scores(self, texts: np.ndarray, members: np.ndarray, pairs: np.ndarray, impact: np.ndarray) -> np.ndarray:
        wanted = texts[:, None] * len(self.queries.terms) + members
        at = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return np.where(pairs[at] == wanted, impact[at], 0).sum(axis=1)

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        found = np.concatenate([self.best[query], np.stack([scores, ids])[:, scores > 0]], axis=1)
        self.best[query] = found[:, np.lexsort((found[1], -found[0]))[: self.most]]


def _rank(queries: Queries, weights: Weights, most: int, places: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, rankings = term_hasher(), Rankings(queries, weights, most, places)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in byte_blocks(batch.column(1), BLOCK_BYTES):
                rankings.add(ids[row : row + len(offsets) - 1], *hasher.words(data, offsets))
        number = np.repeat(np.arange(len(rankings.best)), [x.shape[1] for x in rankings.best])
        score, doc = np.concatenate([np.zeros((2, 0), np.int64), *rankings.best], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(doc), pa.array(score)], names=["query", "doc", "score"])

    return run


def _query_blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """The queries in blocks of bounded size, so that the driver never holds them all."""
    ids, texts, size = [], [], 0
    for item, text in items.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += 100 + len(text or "")
        if size > QUERY_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 50, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", places: int = PLACES) -> DataFrame:
    """The `most` best texts for the text of every item: (item_id_col, rank, id_col, score).

    Ids of documents must be whole numbers.  Ranks start at 1; equal scores
    are ordered by id, and texts that share no term with an item are not ranked
    for it.  A null or empty text has no terms.  Documents without an id count
    in the statistics but can't be named in a ranking; rows that repeat a
    document are ranked each, and so are items that repeat.  Without items
    or documents the result is empty.  Fewer `places` make looser bounds and
    more exact scores to compute, but never change the result.
    """
    item_type = items.schema[item_id_col].dataType
    results = []
    texts = docs.select(F.col(text_col).alias("text"))
    named = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    by_rank = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    for ids, asked in _query_blocks(items.select(item_id_col, item_text_col)):
        queries = Queries.of(ids, asked)
        found = named.mapInArrow(_rank(queries, weigh(texts, queries), most, places), "query bigint, doc bigint, score bigint")
        best = found.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= most)
        names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"query bigint, item {item_type.simpleString()}")
        results.append(best.join(F.broadcast(names), "query").select(F.col("item").alias(item_id_col), "rank", F.col("doc").alias(id_col), "score"))
    if not results:
        return docs.sparkSession.createDataFrame([], f"{item_id_col} {item_type.simpleString()}, rank int, {id_col} bigint, score bigint")
    return reduce(DataFrame.union, results)
