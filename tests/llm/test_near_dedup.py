"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tagtide.llm import open_buckets, queries
from tagtide.llm.minhash import SimilarityConfig, signature_matrix
from tagtide.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.comparing import rows
from tests.llm.corpora import make_docs_df, edited, make_df, make_numbered_words


def _extract_shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}


def _brute_force_near_dedup(texts):
    shingle_sets, components = list(map(_extract_shingles, texts)), list(
        range(len(texts))
    )
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (i, len(shingle_sets[i]), min_id, i == min_id)
        for i, min_id in enumerate(components)
    ]


def test_clusters_near_threshold_match_brute_force_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(open_buckets, "CROWD", 12)
    monkeypatch.setattr(open_buckets, "NODES_PER_TILE", 8)
    monkeypatch.setattr(open_buckets, "SHINGLES_PER_BLOCK", 1500)
    rng = random.Random(4)
    edited_variants = [
        edited(make_numbered_words("base", 100), rng.randint(1, 5), rng)
        for _ in range(200)
    ]
    shared_passage = [
        f"{make_numbered_words('p', 64)} {make_numbered_words(f'u{n}x', 6 + n // 4)}"
        for n in range(80)
    ]
    chain = [make_numbered_words("c", 60, start=5 * n) for n in range(40)]
    boundary_cases = [
        make_numbered_words("e", 34),
        make_numbered_words("e", 44),
        make_numbered_words("f", 33),
        make_numbered_words("f", 43),
    ]
    short = ["a b c", "A  b\nC", "a b", "a b c d", "É", "é", "", " "]
    texts = [*edited_variants, *shared_passage, *chain, *boundary_cases, *short]
    rng.shuffle(texts)
    assert rows(
        find_near_duplicates(make_docs_df(spark, texts))
    ) == _brute_force_near_dedup(texts)


def test_handles_edge_case_rows(spark, odd_corpus):
    assert rows(queries.near_copies(spark, odd_corpus)) == [
        (None, 26, None, True),
        (None, 36, 4, False),
        (-5, 35, -5, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 36, -5, False),
        (4, 36, 4, True),
        (4, 36, 4, True),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 1, 8, True),
        (9, 60_021, 9, True),
        (2**63 - 1, 36, 2**63 - 1, True),
    ]


def test_keeps_one_row_per_cluster(spark):
    text = make_numbered_words("w", 50)
    input_rows = [
        (7, text),
        (7, text),
        (9, f"{text} more"),
        (None, text),
        (1, None),
        (2, ""),
        (3, "x"),
    ]
    deduped_df = drop_near_duplicates(make_df(spark, "documents", input_rows))
    assert rows(deduped_df.drop("lang")) == [(1, None), (2, ""), (3, "x"), (7, text)]


def test_signatures_prune_dissimilar_pairs_and_keep_pairs_at_threshold():
    config = SimilarityConfig()
    pair_ids = np.arange(300)

    def make_signatures(n_words):
        texts = (
            make_numbered_words(f"t{pair_id}x", n_words).encode()
            for pair_id in pair_ids
        )
        return signature_matrix(pa.array([config.sketch(text)[3] for text in texts]))

    full_signatures = make_signatures(204)
    assert (
        len(
            config.survivors(full_signatures, make_signatures(154), pair_ids, pair_ids)[
                0
            ]
        )
        == 300
    )
    assert (
        len(
            config.survivors(full_signatures, make_signatures(64), pair_ids, pair_ids)[
                0
            ]
        )
        == 0
    )
    assert (
        SimilarityConfig(miss_probability=0.01).least_agreements
        > config.least_agreements
    )
