"""Benchmark items of every length, with words replaced, against a comparison at every place."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest

from claimwise.llm import benchmark_leaks


def leaks_by_brute_force(item, text):
    need = min(13, len(item))
    for shift in range(-len(item) + need, len(text) - need + 1):
        equal = [0 <= i + shift < len(text) and item[i] == text[i + shift] for i in range(len(item))]
        inside = [0 <= i + shift < len(text) for i in range(len(item))]
        for at in range(len(item) - need + 1):
            if all(inside[at:at + need]) and sum(equal[at:at + need]) >= math.ceil(0.8 * need):
                return True
    return False


def test_items_of_1_to_20_words(spark):
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(4))
    items = {n: [word() for _ in range(n)] for n in range(1, 21)}
    texts = []
    for n, item in items.items():
        tolerated = min(n, 13) - math.ceil(0.8 * min(n, 13))
        for count in range(tolerated + 2):  # one more replacement than tolerated, too
            for places in combinations(range(n), count):
                if count < 2 or draw.random() < 0.3:
                    changed = ["other" if i in places else w for i, w in enumerate(item)]
                    texts.append([word() for _ in range(draw.randint(0, 3))] + changed + [word() for _ in range(draw.randint(0, 3))])
    docs = spark.createDataFrame([(i, "  ".join(t).upper()) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id int, text string")
    expected = {(i, n) for i, text in enumerate(texts) for n, item in items.items() if leaks_by_brute_force(item, text)}
    found = benchmark_leaks.benchmark_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert len(found) == len(expected)
    longer = benchmark_leaks.benchmark_leaks(docs, benchmark, least_item_words=8, bytes_per_pass=300).collect()
    assert {(r["doc_id"], r["item_id"]) for r in longer} == {pair for pair in expected if pair[1] >= 8}


@pytest.mark.parametrize("words", range(1, 14))
def test_some_mask_survives_every_tolerated_replacement(words):
    tolerated = words - benchmark_leaks.least_equal(words)
    seeds = benchmark_leaks.item_seeds(words)
    fits = [seed.rjust(len(seed) + at, "0").ljust(words, "0") for seed in seeds for at in range(words - len(seed) + 1)]
    for places in combinations(range(words), tolerated):
        assert any(all(mask[i] == "0" for i in places) for mask in fits)
