"""Test near-duplicate connected components against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import ascii_lower, collect_by_id, make_df, random_words
from tillstone.llm.minhash import TensoredBands
from tillstone.llm.near_dedup import Similarity, near_duplicates


def make_near_duplicate_texts():
    """Build copies near the similarity threshold, a chain of small edits and shared boilerplate."""
    rng = random.Random(1)

    def mutate(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice(["x", "y", str(rng.random())])
        return words

    texts = [mutate(random_words(1, 100), rng.randint(1, 4)) for _ in range(120)]
    texts.append(random_words(2, 90))
    for _ in range(12):
        texts.append(mutate(texts[-1], 2))
    texts += [
        random_words(3, 60) + random_words(100 + n, rng.randint(5, 12))
        for n in range(30)
    ]
    unique_words = [f"w{n}" for n in range(200)]
    texts += [
        unique_words[:103],
        unique_words[:83],
        unique_words[100:200],
        unique_words[100:180],
    ]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "",
        " ",
        None,
    ]


@pytest.mark.parametrize("links_in_one_task", [0, 1000])
def test_components_match_pairwise_comparison(spark, monkeypatch, links_in_one_task):
    monkeypatch.setattr("tillstone.llm.near_dedup.LINKS_IN_ONE_TASK", links_in_one_task)
    texts = make_near_duplicate_texts()
    shingles = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        shingles.append(
            {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))}
        )
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            roots = {component_ids[a], component_ids[b]}
            component_ids = [
                min(roots) if root in roots else root for root in component_ids
            ]
    assert 20 < len(set(component_ids)) < len(texts) - 50

    actual = collect_by_id(
        near_duplicates(
            make_df(spark, enumerate(texts)), Similarity(words_per_shingle=4)
        )
    )
    for n, root in enumerate(component_ids):
        assert (actual[n]["n_shingles"], actual[n]["component_id"]) == (
            len(shingles[n]),
            root,
        )
        assert actual[n]["kept"] == (n == root)


def test_half_key_collision_rate_matches_miss_rate_assumption():
    bands = TensoredBands.for_similarity(0.8)
    assert (bands.halves, bands.rows) == (24, 3) and bands.miss_rate(0.8) < 1e-6
    shingle_hashes = np.random.default_rng(1).integers(
        0, 2**64, (20_000, 20), np.uint64
    )
    collision_counts = (
        bands.half_keys(list(shingle_hashes[:, :18]))
        == bands.half_keys(list(shingle_hashes[:, 2:]))
    ).sum(axis=1)
    assert collision_counts.min() >= 2
    assert collision_counts.mean() == pytest.approx(24 * 0.512, rel=0.01)
    assert collision_counts.var() == pytest.approx(24 * 0.512 * 0.488, rel=0.05)
