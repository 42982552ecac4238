"""Corpus operators on small invented texts and vectors, against plain Python."""

from __future__ import annotations

import math
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tierscope.llm import curve_packing, multiset_hash, ngram_join, pivot_index, source_mixing, virtual_slots
from tierscope.llm.jobs import byte_tokenizer

WORDS = [f"w{k}" for k in range(400)]


def invented_texts() -> list[tuple]:
    """Texts made up for the test: near copies, copies, short, empty, null and odd ones; an extra column clashes."""
    random = np.random.default_rng(3)
    rows = []
    for k in range(12):
        words = list(random.choice(WORDS, 60 + 10 * k))
        rows.append(" ".join(words))
        for _ in range(3):
            words[random.integers(len(words))] = "Changed"
            rows.append(" ".join(words))
    rows += [rows[0], rows[0].upper(), "", None, " \n ", "one", "one", "one two", "x" * 50_000, "a b c " * 5_000, "ü ß <|endoftext|>  y\n z"]
    return [(k, text, "s" if k % 3 else None, "same") for k, text in enumerate(rows)] + [(None, "no id", "s", "same"), (5, rows[5], "s", "same")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_texts(), "doc_id bigint, text string, source string, id string")


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("width,share", [(3, (9, 10)), (5, (8, 10)), (2, (1, 2))])
def test_ngram_groups_equal_brute_force(docs, width, share):
    sets = {}
    for doc_id, text, *_ in invented_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        if doc_id is not None:
            sets[doc_id] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and share[1] * len(sets[a] & sets[b]) >= share[0] * len(sets[a] | sets[b])]
    wanted = {k: (len(sets[k]), c) for k, c in components(sets, links).items()}
    found = ngram_join.ngram_components(docs, width=width, share=share).where("doc_id is not null").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == wanted
    assert len(found) == len(invented_texts()) - 1


@pytest.mark.parametrize("whole", [1, 8])
def test_large_clusters_equal_brute_force(spark, monkeypatch, whole):
    # Blocks of four: groups of near copies, texts between two groups and a chain take many of them.
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 4)
    monkeypatch.setattr(ngram_join, "WHOLE_BLOCKS", whole)
    monkeypatch.setattr(ngram_join, "LEADERS", 1)
    random = np.random.default_rng(8)
    one, other = (list(random.choice(WORDS, 100)) for _ in range(2))
    rows = [" ".join(one[:k] + [f"x{k}"] + one[k + 1 :]) for k in range(40)] + [" ".join(other[:k] + other[k + 1 :]) for k in range(15)]
    rows += [" ".join(one[k : k + 80]) for k in range(0, 20, 4)] + [" ".join(one[:50] + other[50:])]
    sets = [{tuple(t.split()[k : k + 2]) for k in range(len(t.split()) - 1)} for t in rows]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    found = ngram_join.ngram_components(spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string"), width=2)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == components(range(len(sets)), links)


def test_only_fragments_of_several_sets_are_passed_on(spark):
    # Made-up fragments: 1000 sets with 50 of their own each; sets 7 and 8 share three more.
    own = np.random.default_rng(4).integers(-(2**63), 2**63, (1000, 50))
    shared = [-5, 3 << 60, 12345]
    rows = [(k, [*map(int, keys), *(shared if k in (7, 8) else [])]) for k, keys in enumerate(own)]
    found = {r["set_id"]: r["keys"] for r in ngram_join.with_shared_fragments(spark.createDataFrame(rows, "set_id bigint, keys array<bigint>")).collect()}
    assert set(shared) <= set(found[7]) & set(found[8])
    assert sum(map(len, found.values())) < 20


def test_rows_without_an_id_are_read_once(spark):
    rows = [(None, f"made up {k // 2} for the test {k // 2} words {k // 2}") for k in range(3000)]
    found = ngram_join.ngram_components(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert found.where("n_shingles > 0 and component_id is null").count() == 3000


def test_pieces_join_to_the_tokens_of_every_text(docs):
    encoder = Tokenizer.from_str(byte_tokenizer())
    pieces = curve_packing.pack_documents(docs, byte_tokenizer(), 1, 64).where("doc_id is not null and doc_id != 5").collect()
    found: dict = {}
    for piece in sorted(pieces, key=lambda p: p["start"]):
        ids = found.setdefault(piece["doc_id"], [])
        assert piece["start"] == len(ids)
        ids += np.frombuffer(piece["ids"], "<u4").tolist()
    wanted = {k: encoder.encode(text or "", add_special_tokens=False).ids + [1] for k, text, *_ in invented_texts() if k not in (None, 5)}
    assert found == wanted
    assert all(p["offset"] + len(p["ids"]) // 4 <= 64 for p in pieces)


def test_curve_visits_neighbours():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = curve_packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_fingerprints_ignore_order_and_can_be_updated(spark):
    texts = ["a b c d\ne f g h", "e f g h\na b c d", "a b c d", "e f g h", "", None, "\n", "A b c d"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = dict(multiset_hash.fingerprint_documents(rows).collect())
    assert got[0] == got[1] == multiset_hash.combine(got[2], got[3])
    assert multiset_hash.combine(got[0], got[3], -1) == got[2]
    assert got[4] == got[5] and len({got[k] for k in (0, 2, 3, 4, 6, 7)}) == 6


def test_next_documents_wrap_around(spark):
    rows = spark.createDataFrame([(k, f"t{k}") for k in range(50)], "doc_id bigint, text string").repartition(5)
    assert {(r["id"], r["next"]) for r in multiset_hash.with_next_document(rows).collect()} == {(k, f"t{(k - 1) % 50}") for k in range(50)}


def test_shards_are_even_and_gapless(docs, tmp_path):
    found = virtual_slots.shard_documents(docs.where("length(text) < 2000 or text is null"), str(tmp_path / "map"), 4).collect()
    for shard in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes)
    stored = virtual_slots.SlotMap.stored(docs.sparkSession.read.parquet(str(tmp_path / "map")))
    assert len(stored.versions) == 2 and {(r["virtual_slot"], r["shard"]) for r in found} <= set(enumerate(stored.versions[-1]))


def test_a_stored_slot_map_is_edited(docs, tmp_path):
    path, short = str(tmp_path / "map"), docs.where("length(text) < 2000 or text is null")
    first = {r["virtual_slot"]: r["shard"] for r in virtual_slots.shard_documents(short.where("doc_id % 5 != 0"), path, 4).collect()}
    second = {r["virtual_slot"]: (r["shard"], r["map_version"]) for r in virtual_slots.shard_documents(short, path, 4).collect()}
    assert {version for _, version in second.values()} == {3}
    assert sum(second[slot][0] == shard for slot, shard in first.items()) > 0.6 * len(first)
    fewer = virtual_slots.shard_documents(short, path, 3).collect()
    assert {r["shard"] for r in fewer} == {0, 1, 2} and {r["map_version"] for r in fewer} == {5}
    sizes = [sum(r["size"] for r in fewer if r["shard"] == s) for s in range(3)]
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes)


def test_sources_reach_their_weights(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"), F.lit(1).alias("rate"), F.lit("clash").alias("Copy_number"))
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(rows, weights)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 10_000) < 500 for n in counts.values())
    assert mixed.columns == [*rows.columns, "_copy_number"]
    none = mixed.where("source = 'large'").select("doc_id").distinct().count() / 18_000
    assert math.isclose(none, 1 - math.exp(-10_000 / 18_000), abs_tol=0.02)


def test_close_vectors_equal_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((30, 16))
    vectors = [(centres[k % 30] + 0.05 * random.standard_normal(16)).tolist() for k in range(300)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)]
    rows += [(300, vectors[0], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, vectors[0], None), (305, [1.0, None], 0), (306, [], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    held = {k: (np.array(v, np.float32).astype(float), label) for k, v, label in rows if k <= 300}
    near = [(a, b) for a, b in combinations(held, 2) if held[a][1] == held[b][1] and held[a][0] @ held[b][0] >= 0.98 * np.linalg.norm(held[a][0]) * np.linalg.norm(held[b][0])]
    found = {r["vec_id"]: r for r in pivot_index.near_vectors(table).collect()}
    links = sum(r["n_links"] for r in found.values())
    assert 0.95 * 2 * len(near) <= links <= 2 * len(near)
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(301, 307))
    assert found[300]["component_id"] == found[0]["component_id"]


def test_empty_tables(docs, tmp_path):
    none = docs.where("false")
    assert ngram_join.ngram_components(none).count() == 0
    assert curve_packing.pack_documents(none, byte_tokenizer(), 1).count() == 0
    assert multiset_hash.with_next_document(none).count() == 0
    assert source_mixing.mix_sources(none).count() == 0
    assert virtual_slots.shard_documents(none, str(tmp_path / "map")).count() == 0
    assert pivot_index.near_vectors(docs.sparkSession.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
    assert os.path.isdir(tmp_path / "map") and zlib.crc32(b"") == 0
