"""Fill-in-the-middle, periodic runs and sequence packing against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimwise.llm import fill_in_middle, periodic_runs, sequence_packing

SPACE = r"[\x20\x09-\x0D]"


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    text = lambda words, n: draw.choice(["", " ", "\n"]) + "".join(
        draw.choice(words) + draw.choice([" ", " ", "\n", " \t"]) for _ in range(n)) + draw.choice(["", "end"])
    shared = text(["größe", "sharedpassage", "日本語", "a"], 900)
    return [None, "", "   ", "one", " one ", "has <P> inside", "é" * 5000, " ".join("ab" * 3000), shared + " x", "y " + shared,
            "no break  wide \x1c sign", "x " * 4000, *[text(["a", "b"], draw.randint(1, 60)) for _ in range(150)],
            *[text(["a", "b", "c", "dd", "ée"], draw.randint(1, 900)) for _ in range(60)]]


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    return dict(enumerate(made_up_texts(), start=10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "kept", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, other string, output string, runs string").repartition(3)


def expected_example(key, text):
    """The form and the output, with units found by a pattern."""
    text = text or ""
    units = re.findall(rf"{SPACE}*[^\x20\x09-\x0D]+|{SPACE}+", text)
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    one, two = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(docs, texts):
    found = fill_in_middle.fill_in_middle(docs).withColumn("again", fill_in_middle.restored()).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row["units"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == expected_example(
            row["doc_id"], texts[row["doc_id"]])
        assert row["again"] == (texts[row["doc_id"]] or "")
        assert (row["other"], row["runs"]) == ("kept", "clash")
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_units_do_not_depend_on_where_chunks_end():
    draw = random.Random(4)
    for _ in range(300):
        text = "".join(draw.choice("ab é\n") for _ in range(draw.randint(1, 30)))
        body = text.encode()
        cuts = sorted({0, len(body), *(i for i in range(1, len(body)) if body[i] & 0xC0 != 0x80 and draw.random() < 0.4)})
        chunked = fill_in_middle.ChunkedText([body[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], fill_in_middle.Summaries())
        units = re.findall(rf"{SPACE}*[^\x20\x09-\x0D]+|{SPACE}+", text)
        assert chunked.units == len(units)
        for k in range(len(units) + 1):
            before = "".join(units[:k])
            assert chunked.end_of(k) == (len(before.encode()), len(before))


def runs_by_brute_force(words, least_words, least_periods):
    runs = []
    for period in range(1, len(words) // least_periods + 1):
        start = None
        for i in range(len(words) - period + 1):
            equal = i + period < len(words) and words[i] == words[i + period]
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i + period - start
                if length >= max(least_words, least_periods * period) and not any(
                        all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period)):
                    runs.append((start, length, period))
                start = None
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("least_words", "least_periods"), [(6, 4), (2, 2), (9, 3)])
def test_periodic_runs(docs, texts, least_words, least_periods):
    small = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 2500)
    found = {row["doc_id"]: row for row in periodic_runs.periodic_runs(small, "text", least_words, least_periods).collect()}
    assert sum(len(row["runs"]) for row in found.values()) > 50
    for key, row in found.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[key] or "")
        expected = runs_by_brute_force(words, least_words, least_periods)
        assert [tuple(run) for run in row["runs"]] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in gone)
        assert (row["other"], row["output"]) == ("kept", "clash")
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_a_text_that_only_repeats(spark):
    docs = spark.createDataFrame([(1, "word " * 300_000), (2, "a b c " * 100_000)], "doc_id long, text string")
    found = {row["doc_id"]: row for row in periodic_runs.periodic_runs(docs).collect()}
    assert [tuple(run) for run in found[1]["runs"]] == [(0, 300_000, 1)]
    assert [tuple(run) for run in found[2]["runs"]] == [(0, 300_000, 3)]
    assert found[2]["collapsed"] == "a b c"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    letters = {letter: i for i, letter in enumerate("abcdexyno", start=5)}
    tokenizer = Tokenizer(models.BPE({**letters, "ab": 20, "?": 0}, [("a", "b")], unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"\s+"), "removed")
    return tokenizer


def test_packed_sequences(spark, docs, texts, tokenizer):
    pieces = sequence_packing.pack_sequences(docs, tokenizer.to_str().encode(), end_id=1, capacity=64)
    rows = pieces.collect()
    own, placed = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row["token_ids"]) == 4 * row["length"]
        own[row["doc_id"]].append((row["piece"], row["start"], np.frombuffer(row["token_ids"], "<u4").tolist()))
        placed[row["sequence_id"]].append((row["offset"], row["length"]))
    assert own.keys() == texts.keys()
    for key, found in own.items():
        found.sort()
        expected = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, 1]
        assert [ids for _, _, ids in found] == [expected[i:i + 64] for i in range(0, len(expected), 64)]
        assert [(piece, start) for piece, start, _ in found] == [(i, 64 * i) for i in range(len(found))]
    for parts in placed.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(placed) <= -(-sum(row["length"] for row in rows) // 64) + 1
    whole = {row["sequence_id"]: len(row["token_ids"]) // 4 for row in sequence_packing.packed_ids(pieces).collect()}
    assert whole == {key: sum(n for _, n in parts) for key, parts in placed.items()}
    assert sequence_packing.pack_sequences(docs.limit(0), tokenizer.to_str().encode(), end_id=1).count() == 0


def test_words_are_put_together_from_their_parts():
    from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

    letters = {letter: i for i, letter in enumerate("abdnost'!?.<|>1\u00e9", start=5)}
    tokenizer = Tokenizer(models.BPE({**letters, "ab": 30, "*": 0}, [("a", "b")], unk_token="*"))
    tokenizer.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"'t|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"), "removed", invert=True)
    tokenizer.add_special_tokens([AddedToken("<|nab|>", special=True)])
    encoder = sequence_packing.WordEncoder(tokenizer.to_str().encode())
    # made up for the test
    texts = ["", "ab! AB? ab.\nAb!? ab", "don't DON'T 'tab'", "ab<|nab|>ab <|ab", "e\u0301 \u00c9a 11\u00b2b", " a\u00a0b\tb  a\u0416 ", None]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))]
    assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    encoded = []
    encoder = sequence_packing.WordEncoder(tokenizer.to_str().encode())
    for name in ("tokenizer", "part_tokenizer"):
        own = getattr(encoder, name)
        setattr(encoder, name, SimpleNamespace(encode_batch_fast=lambda new, own=own, **how: (
            encoded.extend(new), own.encode_batch_fast(new, **how))[1]))
    list(encoder.encode(pa.array(["ab! AB! Ab? aB? ab"])))
    assert sorted(encoded) == ["!", "?", "ab"]  # five distinct words


def test_two_documents_replace_the_smallest_where_they_fill_the_gap():
    counts = np.zeros(11, dtype=np.int64)
    counts[[7, 2, 1]] = 1, 2, 1  # greedy filling takes 7 and 2, and leaves a gap that 1 fills
    assert sequence_packing.PackingPlan.of(counts).sequences == 2
    counts = np.zeros(21, dtype=np.int64)
    counts[[11, 8, 5, 4]] = 1, 1, 1, 1  # 11 + 8 leaves a gap of one; 5 + 4 in place of 8 leaves none
    plan = sequence_packing.PackingPlan.of(counts)
    sequence, _ = plan.places(np.array([11, 8, 5, 4]), np.zeros(4, dtype=np.int64))
    assert sequence.tolist() == [0, 1, 0, 0]


def test_plans_stay_small_and_tight():
    draw = np.random.default_rng(2)
    lengths = np.clip(np.exp(draw.normal(5, 1.5, 300_000)).astype(int), 1, 4096)
    plan = sequence_packing.PackingPlan.of(np.bincount(lengths, minlength=4097))
    assert plan.sequences <= lengths.sum() / 4096 * 1.001 + 1
    assert len(plan.length) < 50_000
