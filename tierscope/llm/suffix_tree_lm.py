"""A probabilistic suffix tree over words, learnt from a corpus and used to score its texts.

The tree's root is the distribution of single words.  A longer context becomes
a state only if its next-word distribution differs enough from that of the
context without its first word, which must be a state itself; so contexts grow
as long as another word tells more.  Each distribution is smoothed with its
parent's, and a word is predicted from the longest suffix that is a state.

Neither the word counts nor the tree of a whole corpus fit into one task, so both
are tables.  Texts are dealt into groups of bounded size, each group asks for
its own distinct words and contexts only, and is then scored with those.  Bitmaps
of bounded size tell tasks which contexts cannot be in a table; they save
shuffling and never change a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.llm.key_bits import KeyBits, KeyIndex, by_range, joined_bits, key_order, repeated_bits, repeated_keys, short_keys
from tierscope.llm.text_arrays import WordHasher, byte_blocks, word_keys
from tierscope.session import small_batches, stored

#: Texts are read in blocks of about this many bytes.
BLOCK_BYTES = 1 << 18
#: Bytes of text scored together.
GROUP_BYTES = 16 << 20
#: Groups are scored in so many rounds; the shuffle files of one are gone before the next begins.
ROUNDS = 6
#: How often a context with its next word must occur.
LEAST_COUNT = 2
#: A state must make its own followers this much likelier than its parent does (sum of natural logarithms).
DIVERGENCE = 10.0
#: Taken from every stored follower's count and left to the parent.
DISCOUNT = 0.5
#: Stands for the end of a text, and before its first word.
END = np.uint64(0x5EED5EED5EED5EED)
#: Keys of runs of words are polynomials in this number, so that a run's key follows from those of shorter runs.
_BASE = 0x9E3779B97F4A7C15
#: Tokens, or counted pairs, that a task works on together.
_TOGETHER = 2_000_000


@dataclass
class Tokens:
    """Hashed words of a block of texts, each text closed by END; where texts begin; and each token's place in its text."""

    words: np.ndarray
    starts: np.ndarray
    place: np.ndarray

    def __post_init__(self) -> None:
        # What closes a text also stands before the next one.
        self._led = np.concatenate([[END], self.words])

    def previous(self) -> np.ndarray:
        """The token before each one."""
        return self._led[:-1]

    def longer(self, at: np.ndarray, context: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose text has `length` tokens before them, as a mask, and their contexts with one more token in front."""
        inside = self.place[at] >= length - 1
        return inside, context[inside] + self._led[at[inside] - (length - 1)] * np.uint64(pow(_BASE, length - 1, 1 << 64))


def tokens(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> Tokens:
    words, first = word_keys(hasher, data, offsets)
    texts = len(offsets) - 1
    starts = first + np.arange(texts + 1)
    out = np.full(len(words) + texts, END, dtype=np.uint64)
    inside = np.ones(len(out), dtype=bool)
    inside[starts[1:] - 1] = False
    out[inside] = words
    return Tokens(out, starts, np.arange(len(out)) - np.repeat(starts[:-1], np.diff(starts)))


def join_keys(context: np.ndarray, following: np.ndarray) -> np.ndarray:
    return context * np.uint64(_BASE) + following


def _sorted_once(keys: list[np.ndarray]) -> np.ndarray:
    """The distinct keys of several arrays; sorting is several times faster than the hash table of np.unique."""
    keys = np.sort(np.concatenate(keys))
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def _distinct(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key is found once, by ascending key, and how often it occurs or the sum of its `n`."""
    order = key_order(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    if n is None:
        return order[first], np.diff(first, append=len(keys))
    return order[first], np.add.reduceat(n[order], first) if len(keys) else n


@dataclass
class SuffixTree:
    """States by context length: their keys, the weight left to the parent, and followers with their own share."""

    tokens: int = 0
    unseen: float = 1.0
    states: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    followers: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    _indexes: list[tuple[KeyIndex, KeyIndex]] = field(default_factory=list)

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Known words by frequency; all unknown ones together as often as words were seen only once."""
        return np.where(counts > 0, (1 - self.unseen) * counts / max(self.tokens, 1), self.unseen)

    def probabilities(self, text: Tokens, counts: np.ndarray) -> np.ndarray:
        self._indexes += [(KeyIndex(keys), KeyIndex(pairs)) for (keys, _), (pairs, _) in zip(self.states[len(self._indexes) :], self.followers[len(self._indexes) :], strict=True)]
        chance = self.root(counts)
        at = np.arange(len(text.words))
        context = text.previous()
        for length, ((states, pairs), (_, left), (_, shares)) in enumerate(zip(self._indexes, self.states, self.followers, strict=True), 1):
            if length > 1:
                inside, context = text.longer(at, context, length)
                at = at[inside]
            state, is_state = states.find(context)
            # Only positions whose context is a state can have a longer one.
            at, context, state = at[is_state], context[is_state], state[is_state]
            pair, stored = pairs.find(join_keys(context, text.words[at]))
            own = np.zeros(len(at))
            own[stored] = shares[pair[stored]]
            chance[at] = left[state] * chance[at] + own
        return chance

    def grow(self, context: np.ndarray, following: np.ndarray, n: np.ndarray, total: np.ndarray, parent: np.ndarray) -> None:
        """Add the next depth from counted (context, following) pairs.

        `total` counts each pair's context and `parent` is the probability of
        `following` one level up.
        """
        if not len(context):
            self.states.append((context, np.zeros(0)))
            self.followers.append((context, np.zeros(0)))
            return
        keys, group = np.unique(context, return_inverse=True)
        share = (n - DISCOUNT) / np.maximum(total, n)
        left = 1 - np.bincount(group, share, minlength=len(keys))
        size = np.zeros(len(keys))
        size[group] = np.maximum(total, n)
        gain = np.bincount(group, n * np.log((share + left[group] * parent) / parent), minlength=len(keys))
        gain += (size - np.bincount(group, n, minlength=len(keys))) * np.log(np.maximum(left, 1e-12))
        keep = gain >= DIVERGENCE
        pairs = join_keys(context, following)[keep[group]]
        order = key_order(pairs)
        self.states.append((keys[keep], left[keep]))
        self.followers.append((pairs[order], share[keep[group]][order]))


#: Tables of keys: one row for a range of keys, a kind and a stretch of the work, with arrays of numbers.
_KEYS = "part int, kind int, keys binary, n binary"
_MODEL = "part int, kind int, keys binary, value binary, chance binary"


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    """Rows of one of the tables of keys; arrays become bytes."""
    columns = list(zip(*rows, strict=True)) or [[]] * (schema.count(",") + 1)
    names, kinds = zip(*(column.split() for column in schema.split(", ")), strict=True)
    packed = [[x if x is None else x.tobytes() for x in column] if kind == "binary" else column for column, kind in zip(columns, kinds, strict=True)]
    return pa.table([pa.array(x, pa.binary() if kind == "binary" else pa.int32()) for x, kind in zip(packed, kinds, strict=True)], names=names)


def _joined(rows: pa.Table, column: str, kind: type, width: int = 1) -> np.ndarray:
    """The arrays of a column one after the other; with a width, arrays of so many lines."""
    arrays = [np.frombuffer(x.as_buffer(), kind).reshape(width, -1) for x in rows.column(column)]
    out = np.concatenate(arrays, axis=1) if arrays else np.zeros((width, 0), kind)
    return out if width > 1 else out[0]


def _of_kind(rows: pa.Table, kind: int) -> pa.Table:
    return rows.take(np.flatnonzero(rows.column("kind").to_numpy() == kind))


def _picked(texts: Iterator[pa.RecordBatch], pick: Callable[[Tokens], dict[int, np.ndarray]]) -> Iterator[dict[int, np.ndarray]]:
    """What `pick` finds in long stretches of texts, by kind."""
    hasher = WordHasher()
    kept, held = [], 0
    for batch in texts:
        for _, data, offsets in byte_blocks(batch.column(0), BLOCK_BYTES):
            kept.append(pick(tokens(hasher, data, offsets)))
            held += sum(x.shape[-1] for x in kept[-1].values())
            if held > _TOGETHER:
                found = {kind: np.concatenate([x.pop(kind) for x in kept], axis=-1) for kind in list(kept[0])}
                kept, held = [], 0
                yield found
                del found
    if held:
        yield {kind: np.concatenate([x[kind] for x in kept], axis=-1) for kind in kept[0]}


def _counted(split: int, pick: Callable[[Tokens], dict[int, np.ndarray]]):
    """Count what `pick` finds: the first line of each array is what is counted, the last one decides on the range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _picked(batches, pick):
            # One kind at a time, so that not all of them are in memory twice.
            for kind in list(found):
                columns = found.pop(kind)
                if len(columns) == 1:
                    keys, n = np.unique(columns[0], return_counts=True)
                    columns = keys[None]
                else:
                    at, n = _distinct(columns[0])
                    columns = columns[:, at]
                yield from _table(_KEYS, [(part, kind, columns[:, chosen], n[chosen]) for part, chosen in by_range(columns[-1], split)]).to_batches()

    return run


def _words_and_runs(texts: DataFrame, split: int) -> tuple[DataFrame, KeyBits]:
    """Word counts, and which runs of two and of three tokens may occur LEAST_COUNT times.

    With the counts of each range of keys stand their sum, the number of words
    that occur once, and that of all words.  Ranges of runs are half as long.
    """

    def pick(text: Tokens) -> dict[int, np.ndarray]:
        inside, longer = text.longer(np.arange(len(text.words)), text.previous(), 2)
        return {0: text.words, 1: np.concatenate([join_keys(text.previous(), text.words), join_keys(longer, text.words[inside])])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _picked(batches, pick):
            words, n = np.unique(found[0], return_counts=True)
            yield from _table(_KEYS, [(part, 0, words[x], n[x]) for part, x in by_range(words, split)]).to_batches()
            keys = np.sort(found[1])
            # Of equal keys, LEAST_COUNT are enough.
            more = np.ones(len(keys), dtype=bool)
            more[LEAST_COUNT:] = keys[LEAST_COUNT:] != keys[:-LEAST_COUNT]
            part, short = short_keys(keys[more], split + 1).columns
            yield pa.RecordBatch.from_arrays([part, pa.array([1] * len(part), pa.int32()), short, pa.nulls(len(part), pa.binary())], names=["part", "kind", "keys", "n"])

    def count(rows: pa.Table) -> pa.Table:
        part = rows.column("part")[0].as_py()
        if rows.column("kind")[0].as_py():
            table, numbers = _table(_MODEL, [(part, 1, None, None, None)]), (None, None, None)
            bits = repeated_bits(rows.column("keys"), split + 1, LEAST_COUNT)
        else:
            words, bits = _joined(rows, "keys", np.uint64), None
            at, n = _distinct(words, _joined(rows, "n", np.int64))
            table, numbers = _table(_MODEL, [(part, 0, words[at], n.astype(np.float64), None)]), (n.sum(), (n == 1).sum(), len(n))
        for name, number in zip(("tokens", "once", "words"), numbers, strict=True):
            table = table.append_column(name, pa.array([number], pa.int64()))
        return table.append_column("bits", pa.array([bits], pa.binary()))

    counted = stored(texts.mapInArrow(run, _KEYS).groupBy("part", "kind").applyInArrow(count, f"{_MODEL}, tokens bigint, once bigint, words bigint, bits binary"))
    return counted.where("kind = 0").drop("bits"), joined_bits(counted.where("kind = 1").select("part", "bits"), split + 1)


def _table_bits(model: DataFrame, split: int) -> KeyBits:
    """Which keys may be in a table of keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield short_keys(np.sort(_joined(pa.table(batch), "keys", np.uint64)), split)

    return repeated_keys(model.select("keys").mapInArrow(run, "part int, keys binary"), split, 1)


def _pairs(lengths: range, repeated: Broadcast[np.ndarray], tree: Broadcast[np.ndarray] | None):
    """Pairs of a context and its following word, by length of the context: the pair, the context, and the pair without its first token.

    From three tokens on also the contexts themselves, as minus their length.
    Left out is what the repeated runs of two and three tokens and the tree so
    far rule out: contexts that do not extend a state, and words that this state
    does not store.
    """

    def pick(text: Tokens) -> dict[int, np.ndarray]:
        frequent, model = KeyBits(repeated.value), tree and KeyBits(tree.value)
        at = np.arange(len(text.words))
        context = text.previous()
        shorter, stored, found = text.words, np.ones(len(at), dtype=bool), {}
        for length in range(1, lengths[-1] + 1):
            if length > 1:
                if length <= lengths[0]:
                    state = model.may_hold(context)
                    at, context, stored = at[state], context[state], stored[state]
                shorter = join_keys(context, text.words[at])
                if length == lengths[0]:
                    stored = model.may_hold(shorter)
                inside, context = text.longer(at, context, length)
                at, shorter, stored = at[inside], shorter[inside], stored[inside]
                if length == 3:
                    often = frequent.may_hold(context)
                    at, context, shorter, stored = at[often], context[often], shorter[often], stored[often]
            if length in lengths:
                chosen = np.flatnonzero(stored)
                pair = join_keys(context[chosen], text.words[at[chosen]])
                if length < 3:
                    often = frequent.may_hold(pair)
                    chosen, pair = chosen[often], pair[often]
                found[length] = np.stack([pair, context[chosen], shorter[chosen]])
                if length > 2:
                    found[-length] = context[None]
        return found

    return pick


def _with_parents(split: int, root: SuffixTree):
    """Pairs that occur often enough, with the chance of their word one level up, dealt by context; and counted contexts."""

    def run(found: pa.Table, parents: pa.Table) -> pa.Table:
        if not len(found):
            return _table(_MODEL, [])
        kind = abs(found.column("kind")[0].as_py())
        pairs, contexts = _of_kind(found, kind), _of_kind(found, -kind)
        rows = []
        if len(contexts):
            columns = _joined(contexts, "keys", np.uint64)
            at, n = _distinct(columns, _joined(contexts, "n", np.int64))
            at, n = at[n >= LEAST_COUNT], n[n >= LEAST_COUNT]
            rows.append((found.column("part")[0].as_py(), -kind, columns[at], n.astype(np.float64), None))
        if not len(pairs) or not len(parents):
            return _table(_MODEL, rows)
        columns = _joined(pairs, "keys", np.uint64, 3)
        at, n = _distinct(columns[0], _joined(pairs, "n", np.int64))
        (pair, context, shorter), n = columns[:, at[n >= LEAST_COUNT]], n[n >= LEAST_COUNT]
        keys = _joined(parents, "keys", np.uint64)
        chance = root.root(_joined(parents, "value", np.float64)) if kind == 1 else _joined(parents, "chance", np.float64)
        order = key_order(keys)
        place, known = KeyIndex(keys[order]).find(shorter)
        pair, context, n, chance = pair[known], context[known], n[known], chance[order[place[known]]]
        return _table(_MODEL, rows + [(part, kind, np.stack([pair[x], context[x]]), n[x], chance[x]) for part, x in by_range(context, split)])

    return run


def _grow_states(split: int):
    """The states of the next depth, as minus its number, and their followers; after single words also all pairs with their counts."""

    def run(found: pa.Table, contexts: pa.Table) -> pa.Table:
        length = int(np.max(found.column("kind").to_numpy(), initial=0))
        if length < 1:
            return _table(_MODEL, [])
        pairs = _of_kind(found, length)
        contexts = contexts if length < 3 else _of_kind(found, -length)
        pair, context = _joined(pairs, "keys", np.uint64, 2)
        n, parent = _joined(pairs, "value", np.int64), _joined(pairs, "chance", np.float64)
        counted = _joined(contexts, "keys", np.uint64)
        order = key_order(counted)
        total = _joined(contexts, "value", np.float64)[order][KeyIndex(counted[order]).find(context)[0]]
        tree = SuffixTree()
        tree.grow(context, pair - context * np.uint64(_BASE), n, total, parent)
        (states, left), (followers, share) = tree.states[0], tree.followers[0]
        rows = [(part, -length, states[x], left[x].astype(np.float32), None) for part, x in by_range(states, split)]
        order = key_order(pair)
        order = order[KeyIndex(followers).find(pair[order])[1]]
        chance = left[KeyIndex(states).find(context[order])[0]] * parent[order] + share if len(order) else share
        rows += [(part, length, followers[x], share[x].astype(np.float32), chance[x]) for part, x in by_range(followers, split)]
        if length == 1:
            rows += [(part, _COUNTS, pair[x], n[x].astype(np.float64), None) for part, x in by_range(pair, split)]
        return _table(_MODEL, rows)

    return run


#: The kind of pairs with their counts, which are the contexts of two tokens.
_COUNTS = 1 << 30


@dataclass
class StoredTree:
    """The root; the number of different words; a table of keys; which keys it may hold, beside words; and the length of its longest contexts.

    Kind 0 are word counts, other kinds shares of followers (kind: length of
    the context) and weights that states leave to their parents (minus that length).
    """

    root: SuffixTree
    words: int
    table: DataFrame
    bits: Broadcast[np.ndarray]
    length: int
    split: int


def learn(texts: DataFrame, size: int) -> StoredTree:
    """Build the tree from a one-column table of texts that have about `size` bytes.

    Contexts grow by a token at a time until no longer one is a state.  Those of
    three tokens and more are counted only where they extend a state; from five
    on, one reading of the texts counts lengths up to the next power of two.
    """
    split = (size // (8 * _TOGETHER)).bit_length()
    vocabulary, repeated = _words_and_runs(texts, split)
    whole = [x or 0 for x in vocabulary.agg(F.sum("tokens"), F.sum("once"), F.sum("words")).first()]
    tree = SuffixTree(whole[0], max(whole[1], 1) / (whole[0] + 1))
    level = model = vocabulary.select("part", "kind", "keys", "value", "chance")
    totals = vocabulary.select("part", "keys", "value")
    # Sent to the executors once, not with every reading of the texts.
    send = texts.sparkSession.sparkContext.broadcast
    frequent, held = send(repeated.bits), None
    length = counted_to = 0
    while True:
        length += 1
        if length > counted_to:
            counted_to = length if length < 5 else (1 << length.bit_length()) - 1
            counted = texts.mapInArrow(_counted(split, _pairs(range(length, counted_to + 1), frequent, held)), _KEYS)
            if length < counted_to:
                counted = stored(counted)
        pairs = counted.where(F.abs("kind") == length).groupBy("part").cogroup(level.groupBy("part")).applyInArrow(_with_parents(split, tree), _MODEL)
        grown = stored(pairs.groupBy("part").cogroup(totals.groupBy("part")).applyInArrow(_grow_states(split), _MODEL))
        totals = grown.where(F.col("kind") == _COUNTS).select("part", "keys", "value")
        grown = grown.where(F.col("kind") != _COUNTS)
        added = _table_bits(grown, split)
        if held is None or added.bits.any():
            # Executors keep a copy on disk of each bitmap until it is destroyed.
            before, held = held, send(added.bits if held is None else held.value | added.bits)
            if before is not None:
                before.destroy()
        if not added.bits.any():
            frequent.destroy()
            return StoredTree(tree, whole[2], model, held, length - 1, split)
        model, level = model.union(grown), grown.where(F.col("kind") == length)


def _answers(asked: pa.Table, model: pa.Table) -> pa.Table:
    """What the tree holds for the keys that groups of texts ask for, within one range of keys; a row for each group and kind."""
    known, rows = [], []
    for kind in np.unique(model.column("kind").to_numpy()) if len(asked) else ():
        keys, value = _told(model, kind)
        known.append((int(kind), KeyIndex(keys), value))
    for group, keys in zip(asked.column("group").to_pylist(), asked.column("keys"), strict=True):
        wanted = KeyIndex(np.frombuffer(keys.as_buffer(), np.uint64))
        for kind, index, value in known:
            # The shorter of the two is looked up in the other.
            if len(index.keys) < len(wanted.keys):
                place = np.flatnonzero(wanted.find(index.keys)[1])
            else:
                place, found = index.find(wanted.keys)
                place = place[found]
            if len(place):
                rows.append((group, kind, index.keys[place], value[place]))
    return _table(_ANSWERS, rows)


def _value_type(kind: int) -> type:
    return np.float32 if kind else np.float64


_ANSWERS = "group int, kind int, keys binary, value binary"


def _told(rows: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of one kind, and their values."""
    rows = _of_kind(rows, kind)
    keys = _joined(rows, "keys", np.uint64)
    order = key_order(keys)
    return keys[order], _joined(rows, "value", _value_type(kind))[order]


def score_documents(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows where `learn_from` holds and score every row.

    Words are runs of characters other than ASCII white space, A-Z lowered; an
    end token follows each text, and is all that a null or empty text has.
    Returns id_col, learned, n_tokens, n_known (tokens that occur in the
    learnt texts), train_tokens, log_counts (sum of log10(count + 0.5)),
    vocabulary (distinct learnt tokens) and score, the log10 probability of
    the text in which all unknown words are one event.  Rows with a null
    condition are scored only.  Other columns are not read.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learned"))
    learnt = rows.where("learned").select("text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with small_batches(docs.sparkSession):
        tree = learn(learnt, size)
    groups = size // GROUP_BYTES + 1
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("id", "text"), F.lit(groups)).cast("int"))

    root, bits, lengths, split = tree.root, tree.bits, range(1, tree.length + 1), tree.split

    def ask(table: pa.Table) -> pa.Table:
        hasher = WordHasher()
        keys = np.zeros(0, np.uint64)
        waiting, size, held = [], 0, KeyBits(bits.value)
        for _, data, offsets in byte_blocks(table.column("text"), BLOCK_BYTES):
            text = tokens(hasher, data, offsets)
            at = np.arange(len(text.words))
            context, found = text.previous(), [text.words]
            for length in lengths:
                if length > 1:
                    inside, context = text.longer(at, context, length)
                    at = at[inside]
                state = held.may_hold(context)
                at, context = at[state], context[state]
                pairs = join_keys(context, text.words[at])
                # Contexts of one token are words, which are asked for anyway.
                found += [context[: len(context) if length > 1 else 0], pairs[held.may_hold(pairs)]]
            waiting.append(_sorted_once(found))
            size += len(waiting[-1])
            if size > _TOGETHER:
                keys, waiting, size = _sorted_once([keys, *waiting]), [], 0
        keys = _sorted_once([keys, *waiting])
        group = table.column("group")[0].as_py()
        asked = [(part, group, keys[chosen]) for part, chosen in by_range(keys, split)]
        return _table("part int, group int, keys binary", asked)

    def answer(texts: pa.Table, told: pa.Table) -> pa.Table:
        hasher = WordHasher()
        words, n = _told(told, 0)
        known_words = KeyIndex(words)
        part = SuffixTree(root.tokens, root.unseen, [_told(told, -length) for length in lengths], [_told(told, length) for length in lengths])
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
        for _, data, offsets in byte_blocks(texts.column("text"), BLOCK_BYTES):
            text = tokens(hasher, data, offsets)
            at, known = known_words.find(text.words)
            counts = np.where(known, n[at] if len(n) else 0, 0)
            logs = np.log10(part.probabilities(text, counts))
            sums = [np.add.reduceat(x, text.starts[:-1]) for x in ((counts > 0).astype(np.int64), np.log10(counts + 0.5), logs)]
            out.append((np.diff(text.starts), *sums))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)]
        return pa.table({"id": texts.column("id"), "learned": texts.column("learned"), **dict(zip(("n_tokens", "n_known", "log_counts", "score"), columns, strict=True))})

    model = tree.table.select("part", "kind", "keys", "value")
    kind = docs.schema[id_col].dataType.simpleString()

    def scores(texts: DataFrame) -> DataFrame:
        asked = texts.groupBy("group").applyInArrow(ask, "part int, group int, keys binary")
        told = asked.groupBy("part").cogroup(model.groupBy("part")).applyInArrow(_answers, _ANSWERS)
        return texts.groupBy("group").cogroup(told.groupBy("group")).applyInArrow(
            answer, f"id {kind}, learned boolean, n_tokens bigint, n_known bigint, log_counts double, score double"
        )

    with small_batches(docs.sparkSession):
        scored = reduce(DataFrame.union, [stored(scores(dealt.where(F.col("group") % ROUNDS == k))) for k in range(min(ROUNDS, groups))])
    bits.destroy()
    return scored.select(
        F.col("id").alias(id_col), "learned", "n_tokens", "n_known", F.lit(root.tokens).cast("bigint").alias("train_tokens"), F.lit(tree.words).cast("bigint").alias("vocabulary"), "log_counts", "score"
    )
