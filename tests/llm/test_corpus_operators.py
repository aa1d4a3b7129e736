"""Corpus operators against brute-force versions, on small texts made up for the tests.

The rows hold nulls, empty and blank texts, exact and near copies, repeated
rows, a text far longer than the others, and columns whose names clash with
those that the operators add.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from claimwise.llm import (
    benchmark_leaks,
    byte_pairs,
    exact_copies,
    language_id,
    repeated_bytes,
    repeated_windows,
    shard_packing,
    similar_texts,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, score string, shard string, n_tokens string, key string"


def made_up_texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeéo") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    base, passage = text(120), text(45)
    near = base.split(" ")
    near[60] = "changed"
    return [base, base, " ".join(near), base.replace(" ", "\n"), text(50) + " " + passage + " " + text(40),
            text(30) + "\t" + passage, passage, None, "", "  \n", "one two", "ONE two", text(3000), text(80), "ab " * 150,
            *[text(draw.randint(1, 90)) for _ in range(15)]]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    return list(enumerate(made_up_texts(), start=3))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "s", "h", "n", "k") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_exact_copies(docs, rows, empty):
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault("".join(words_of(t)), []).append((-len(t or ""), i))
    expected = {(i, min(g)[1], len(g), min(g)[1] == i, digest(n.encode())) for n, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_copies.exact_copies(docs).collect()} == expected
    assert exact_copies.exact_copies(empty).count() == 0


def test_quotient_filters_merge_without_loss():
    prints = np.random.default_rng(1).integers(0, 1 << 63, 500).astype(np.uint64)
    prints = np.concatenate([prints, prints[:70], prints[:20]])
    build = exact_copies.CountingQuotientFilter.of
    merged, whole = build(prints[:260]).merged(build(prints[260:])), build(prints)
    assert merged.fingerprints().tolist() == whole.fingerprints().tolist() == sorted(set(prints.tolist()))
    assert merged.counts.tolist() == whole.counts.tolist()


def test_similar_groups(docs, rows, empty):
    sets = {}
    for i, t in rows:
        w = words_of(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w)} if 0 < len(w) < 5 else {tuple(w[k:k + 5]) for k in range(len(w) - 4)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {tuple(r) for r in similar_texts.similar_groups(docs).collect()}
    assert found == {(i, len(s), group[i]) for i, s in sets.items()}
    assert similar_texts.similar_groups(empty).count() == 0


def test_large_family_of_near_copies_is_one_group(spark):
    draw = random.Random(2)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(60):
        own = list(base)
        own[draw.randrange(150)] = f"own{i}"
        texts.append((i, " ".join(own)))
    found = similar_texts.similar_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}


def from_template(count: int, own_words: int, starts: list[int]) -> list[tuple[int, str]]:
    """Made-up texts of 150 words that agree except for a run of words of their own."""
    words = [[f"w{k}" for k in range(150)] for _ in range(count)]
    for i, start in zip(range(count), starts, strict=True):
        words[i][start:start + own_words] = [f"own{i}x{k}" for k in range(own_words)]
    return [(i, " ".join(w)) for i, w in enumerate(words)]


def test_unlike_texts_from_one_template_are_not_compared_pair_by_pair(spark, monkeypatch):
    compared, links = [], similar_texts._links
    monkeypatch.setattr(similar_texts, "_links", lambda pairs, texts: compared.append(pairs.count()) or links(pairs, texts))
    texts = from_template(80, 18, [60] * 80)
    found = similar_texts.similar_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(i, i) for i in range(80)}
    assert sum(compared) <= 5 * len(texts)


def test_long_unconnected_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "LISTED_PAIRS", 10)
    monkeypatch.setattr(similar_texts, "BLOCK_SETS", 9)
    draw = random.Random(4)
    texts = from_template(70, 8, [draw.randrange(5, 137) for _ in range(70)])
    sets = [{tuple(t.split(" ")[k:k + 5]) for k in range(146)} for _, t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = similar_texts.similar_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert 3 < len(set(group)) < 60
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_repeated_bytes(docs, rows, empty):
    bodies = {i: (t or "").encode() for i, t in rows}
    seen = Counter(b[k:k + 200] for b in bodies.values() for k in range(len(b) - 199))
    expected = set()
    for i, b in bodies.items():
        gone = np.zeros(len(b), dtype=bool)
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        expected.add((i, len(b), int(gone.sum()), runs, digest(np.frombuffer(b, np.uint8)[~gone].tobytes())))
    assert {tuple(r) for r in repeated_bytes.repeated_bytes(docs).drop("kept").collect()} == expected
    assert repeated_bytes.repeated_bytes(empty).count() == 0


def test_repeated_words(docs, rows, empty):
    first: dict[tuple, int] = {}
    for i, t in rows:
        w = words_of(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    expected = set()
    for i, t in rows:
        w = words_of(t)
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected.add((i, len(w), len(gone), kept, digest(kept.encode())))
    assert {tuple(r) for r in repeated_windows.repeated_words(docs).collect()} == expected
    assert repeated_windows.repeated_words(empty).count() == 0


def test_shards(docs, rows, empty):
    found = shard_packing.assign_shards(docs, shards=4).toPandas().set_index("doc_id")
    assert found["size"].to_dict() == {i: len((t or "").encode()) + 16 for i, t in rows}
    assert all(sorted(part) == list(range(len(part))) for _, part in found.groupby("shard")["slot"])
    assert found.loc[3, "shard"] == found.loc[4, "shard"]  # equal texts
    assert shard_packing.assign_shards(empty, shards=4).count() == 0


def test_benchmark_leaks(spark, docs, rows):
    passage = words_of(dict(rows)[9])
    changed = [w if k % 9 else "other" for k, w in enumerate(passage)]
    benchmark = spark.createDataFrame([(1, " ".join(changed)), (2, "not in any of the texts at all, really never"),
                                       (3, None), (4, "")], "item_id int, text string")
    found = benchmark_leaks.benchmark_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(7, 1), (8, 1), (9, 1)}
    assert benchmark_leaks.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def ranks_of_single_bytes() -> bytes:
    pairs = [bytes([i]) for i in range(256)] + [b"ab", b" a", b"abc"]
    return b"\n".join(base64.b64encode(token) + b" " + str(i).encode() for i, token in enumerate(pairs))


def test_byte_pairs_round_trip(docs, rows, empty):
    ranks = ranks_of_single_bytes()
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded} == {i: t or "" for i, t in rows}
    encoding, text = byte_pairs._encoding(ranks, byte_pairs.SPLIT_PATTERN), " ".join(t or "" for _, t in rows)
    assert byte_pairs.encode(encoding, text, part_chars=50).tolist() == encoding.encode_ordinary(text)
    assert byte_pairs.encode_texts(empty, ranks).count() == 0


def test_token_counts(docs, rows):
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {token: i for i, token in enumerate([*letters, "ab", "Ġa", "abc"])}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("Ġ", "a"), ("ab", "c")]))
    tokenizer.pre_tokenizer, tokenizer.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    count = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    found = token_counts.count_tokens(docs, tokenizer.to_str().encode()).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == {i: count(t) for i, t in rows}
    draw = random.Random(3)
    for _ in range(300):
        odd = "".join(draw.choice([" ", "  ", "\n", "ab", "é", "'s", "'", "ж", "1", "_", ".", "\xa0"]) for _ in range(40))
        assert token_counts._Counter(tokenizer.to_str().encode()).count(odd) == count(odd), repr(odd)
        text = odd + dict(rows)[15][:900] + odd
        assert token_counts.count_by_chunks(tokenizer, text, draw.choice([60, 200]), draw.choice([5, 30])) == count(text)


def test_languages_of_held_out_texts(spark, empty):
    draw = random.Random(4)
    made = lambda parts: " ".join("".join(draw.choice(parts) for _ in range(3)) for _ in range(60))
    rows = [(i, made(["th", "ing", "er", "on"]), "one") for i in range(80)]
    rows += [(i, made(["ção", "lh", "am", "os"]), "two") for i in range(80, 160)]
    texts = spark.createDataFrame([*rows, (900, None, None), (901, "123 !", "one")], "doc_id long, text string, lang string")
    network = language_id.train_network(texts.where("doc_id % 4 > 0 and doc_id < 900"))
    found = {r["doc_id"]: r for r in language_id.identify(texts, network).collect()}
    held_out = [r for r in found.values() if r["doc_id"] % 4 == 0 and r["doc_id"] < 900]
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) >= 0.95 * len(held_out)
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (900, 901)] == [("und", 0.0)] * 2
    assert language_id.identify(empty, language_id.train_network(empty.withColumnRenamed("key", "lang"))).count() == 0


def test_toxicity_of_held_out_texts(spark, empty):
    draw = random.Random(6)  # made-up words stand for insults
    plain = lambda: [draw.choice("abcdefgh") * 3 + draw.choice(["one", "two", "six"]) for _ in range(60)]
    rows = [(i, " ".join(plain() + (["grumblefog", "nastywort"] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(300)]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    texts = spark.createDataFrame([*[(i, t) for i, t, _ in rows], (900, None)], "doc_id long, text string")
    model = toxicity.train_model(texts, labels.where("doc_id % 5 > 0"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score_texts(texts, model).collect()}
    held_out = [(found[i], y) for i, _, y in rows if i % 5 == 0]
    assert sum((score >= 0.5) == y for score, y in held_out) >= 0.95 * len(held_out)
    assert 0 <= found[900] < 0.5
    assert toxicity.score_texts(empty, model).count() == 0
