"""Tests that compare graph algorithms against NumPy reference solutions."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tagtide.operators.communities import find_communities
from tagtide.operators.distribution import BROADCAST_LIMIT_SETTING
from tagtide.operators.graph import (
    to_bidirectional_edges,
    connected_components,
    find_nearest_seeds,
)
from tagtide.plans import tag_graph
from tagtide.reports.tag_graph import TagGraph
from tagtide.session import default_settings
from tagtide.storage.tables import AppendTable
from tests.building import make_posts_df, read_rows
from tests.comparing import rows
from tests.measuring import measure_shuffled_rows


def _extract_hashtags(text):
    return {token for token in re.split("[ \r\n]", text or "") if "#" in token}


def _build_adjacency_matrix(texts):
    """Return the sorted tags that have an edge and their weighted adjacency matrix."""
    pair_counts = Counter(
        pair
        for text in texts
        for pair in combinations(sorted(_extract_hashtags(text)), 2)
    )
    edges = {pair: weight for pair, weight in pair_counts.items() if weight >= 3}
    tags = sorted({tag for pair in edges for tag in pair})
    weights = np.zeros((len(tags), len(tags)))
    for (a, b), weight in edges.items():
        weights[tags.index(a), tags.index(b)] = weight
    return tags, weights + weights.T


def _assert_page_rank(result_df, texts):
    tags, weights = _build_adjacency_matrix(texts)
    num_tags = len(tags)
    coefficients = np.eye(num_tags) - 0.85 * weights / weights.sum(0)
    expected_scores = np.linalg.solve(coefficients, np.full(num_tags, 0.15 / num_tags))
    actual_tags, strengths, scores = map(list, zip(*rows(result_df)))
    assert (actual_tags, strengths) == (tags, list(weights.sum(0)))
    assert scores == pytest.approx(expected_scores, rel=0.01)


def test_connected_components_on_long_shuffled_chain(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [*pairwise(chain), (1001, 1000), (1000, 1001), (2000, 2000)]
    assert rows(connected_components(spark.createDataFrame(edges))) == [
        *((node, 0, 300) for node in range(300)),
        (1000, 1000, 2),
        (1001, 1000, 2),
    ]


def test_nearest_seed_ties_resolve_to_smallest_seed(spark):
    edges_df = spark.createDataFrame([*pairwise("bxyza"), ("p", "q")], ["src", "dst"])
    seeds_df = spark.createDataFrame([("a",), ("b",)], ["node"])
    assert rows(find_nearest_seeds(to_bidirectional_edges(edges_df), seeds_df)) == [
        ("a", 0, "a"),
        ("b", 0, "b"),
        ("x", 1, "b"),
        ("y", 2, "a"),
        ("z", 1, "a"),
    ]


def test_nearest_seed_search_limits_writes_on_long_chain(spark, monkeypatch):
    writes, original_append = [], AppendTable.append
    monkeypatch.setattr(
        AppendTable, "append", lambda *args: writes.append(original_append(*args))
    )
    edges_df = spark.createDataFrame(list(pairwise(range(51))), ["src", "dst"])
    result_df = find_nearest_seeds(
        to_bidirectional_edges(edges_df), spark.range(1).toDF("node")
    )
    assert (
        rows(result_df) == [(node, node, 0) for node in range(51)] and len(writes) <= 7
    )


def test_centrality_matches_page_rank_on_sample_archive(spark, medium_dir):
    texts = [post["text"] for post in read_rows(medium_dir, "posts")]
    _assert_page_rank(tag_graph.hashtag_centrality(spark, medium_dir), texts)


def test_centrality_converges_when_power_iteration_oscillates(spark):
    star = [f"#hub #leaf{n}" for n in range(60)]
    chain = [f"#leaf{n} #leaf{n + 1}" for n in range(59, 80)]
    texts = [*(star + chain) * 3, *["#leaf80 #heavy #heavy"] * 2000, None]
    _assert_page_rank(TagGraph(make_posts_df(spark, texts)).centrality(), texts)


def test_negativity_propagation_matches_exact_solution(spark, odd_dir):
    posts = read_rows(odd_dir, "posts")
    ratings = {
        row["post_id"]: row["rating"] for row in read_rows(odd_dir, "sentiment_labels")
    }
    rated_posts = [post for post in posts if post["id"] in ratings]
    tags, weights = _build_adjacency_matrix([post["text"] for post in posts])
    negative_flags = [
        [
            ratings[post["id"]] == -1
            for post in rated_posts
            if tag in _extract_hashtags(post["text"])
        ]
        for tag in tags
    ]
    is_seed = np.array([len(flags) >= 3 for flags in negative_flags])
    base_scores = [
        np.mean(flags) if seed else 0.075
        for flags, seed in zip(negative_flags, is_seed)
    ]
    propagation = 0.85 * weights / weights.sum(1, keepdims=True) * ~is_seed[:, None]
    result_df = tag_graph.hashtag_negativity_spread(spark, odd_dir)
    actual_tags, seed_flags, scores = map(list, zip(*rows(result_df)))
    assert is_seed.any() and not is_seed.all()
    assert (actual_tags, seed_flags) == (tags, list(is_seed))
    assert scores == pytest.approx(
        np.linalg.solve(np.eye(len(tags)) - propagation, base_scores), rel=0.01
    )


def test_cliques_sharing_a_hub_form_separate_communities(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20, 30)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(99, node, 6) for clique in cliques for node in clique]
    edges_df = to_bidirectional_edges(
        spark.createDataFrame(edges, ["src", "dst", "weight"])
    )
    community_by_node = dict(rows(find_communities(edges_df)))
    clique_labels = [{community_by_node[node] for node in clique} for clique in cliques]
    assert (
        all(len(labels) == 1 for labels in clique_labels)
        and len(set.union(*clique_labels)) == 4
    )


def test_chain_is_split_into_multiple_communities(spark):
    edges = [(a, b, 1) for a, b in pairwise(range(100))]
    edges_df = to_bidirectional_edges(
        spark.createDataFrame(edges, ["src", "dst", "weight"])
    )
    community_by_node = dict(rows(find_communities(edges_df)))
    assert (
        5
        <= sum(community_by_node[a] != community_by_node[b] for a, b, _ in edges)
        <= 25
    )


def test_broadcast_finds_same_communities_with_fewer_shuffled_rows(spark):
    groups = ["abcd", "efgh", "ijkl"]
    edges = [(a, b, 5) for group in groups for a, b in combinations(group, 2)]
    edges += [("a", "e", 1), ("f", "i", 2)]
    edges_df = to_bidirectional_edges(
        spark.createDataFrame(edges, ["src", "dst", "weight"])
    )
    broadcast_result, broadcast_cost = measure_shuffled_rows(
        spark, lambda: rows(find_communities(edges_df))
    )
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        shuffle_result, shuffle_cost = measure_shuffled_rows(
            spark, lambda: rows(find_communities(edges_df))
        )
    assert broadcast_result == shuffle_result and broadcast_cost < shuffle_cost
    assert len({community for _, community in broadcast_result}) == len(groups)


def test_communities_have_high_modularity_on_sample_archive(spark, medium_dir):
    tags, weights = _build_adjacency_matrix(
        [post["text"] for post in read_rows(medium_dir, "posts")]
    )
    result_df = tag_graph.hashtag_communities(spark, medium_dir)
    actual_tags, labels, sizes, _ = map(list, zip(*rows(result_df)))
    assert actual_tags == tags and sizes == [labels.count(label) for label in labels]
    same_community = np.equal.outer(labels, labels)
    expected_weights = np.outer(weights.sum(0), weights.sum(0)) / weights.sum()
    assert ((weights - expected_weights) * same_community).sum() / weights.sum() > 0.7
