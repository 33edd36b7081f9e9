"""Tests for detecting benchmark contamination in documents. All items are synthetic."""

import re

import pytest

from tagtide.llm import decontamination
from tagtide.llm.decontamination import drop_contaminated, find_contained_items
from tagtide.operators.distribution import BROADCAST_LIMIT_SETTING
from tagtide.session import default_settings
from tagtide.storage.workspace import IterationCheckpointer
from tests.comparing import get_physical_plan, rows
from tests.llm.corpora import make_docs_df, make_df, make_numbered_words

_BENCHMARK_ITEMS = [
    (1, make_numbered_words("a", 44)),
    (2, make_numbered_words("b", 404)),
    (3, make_numbered_words("c", 4004)),
]


@pytest.mark.parametrize(
    "broadcast_limit", ["1000000", "0"], ids=["broadcast", "shuffled"]
)
def test_finds_items_of_any_size_at_containment_threshold(spark, broadcast_limit):
    filler = make_numbered_words("filler", 20_000)
    texts = [
        f"{filler} {make_numbered_words('a', 34)}",
        f"{filler} {make_numbered_words('a', 33)}",
        f"{make_numbered_words('B', 154).replace(' ', ', ')} {filler} {make_numbered_words('b', 154, start=250)}",
        make_numbered_words("b", 303),
        f"{make_numbered_words('c', 3004)} {make_numbered_words('a', 44)}",
    ]
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        matches_df = find_contained_items(
            make_docs_df(spark, texts), make_df(spark, "benchmark", _BENCHMARK_ITEMS)
        )
    assert rows(matches_df.drop("key")) == [
        (0, 1, 0.75),
        (2, 2, 0.75),
        (4, 1, 1.0),
        (4, 3, 0.75),
    ]


def test_finds_short_items_in_longer_documents(spark):
    items = [
        (size, make_numbered_words(letter, size))
        for size, letter in enumerate("abcde", 1)
    ]
    filler = make_numbered_words("filler", 50)
    texts = [f"{filler} {text.upper()}, {filler} {text}" for _, text in items]
    texts += [f"a00 b1 b0 c0 c1 {filler} c2 d0 d1 d2", "b0 b1", "a0 b0"]
    docs = make_docs_df(spark, texts)
    matches_df = find_contained_items(
        docs.union(docs), make_df(spark, "benchmark", items * 2)
    )
    expected = [(0, 1), (1, 2), (2, 3), (3, 4), (4, 5), (6, 2), (7, 1)]
    assert rows(matches_df.drop("key")) == [(*pair, 1.0) for pair in expected]


def test_long_items_need_only_short_signatures(spark):
    items = make_df(spark, "benchmark", _BENCHMARK_ITEMS)
    sketches = decontamination._sketch_items(items, 0.75, 5, 1e-9)
    lengths = sorted(
        len(signature) for (signature,) in sketches.select("signature").collect()
    )
    assert lengths == [18, 18, 18]
    docs = make_docs_df(
        spark,
        [f"{make_numbered_words('filler', 30_000)} {make_numbered_words('c', 3004)}"],
    )
    matches_df = find_contained_items(docs, items.where("item_id = 3"))
    assert rows(matches_df.drop("key")) == [(0, 3, 0.75)]


def test_plans_have_no_python_udfs_and_empty_benchmark_drops_nothing(
    spark, monkeypatch
):
    plans = []
    original_save = IterationCheckpointer.save

    def record_plan(checkpointer, df):
        plans.append(get_physical_plan(df))
        return original_save(checkpointer, df)

    monkeypatch.setattr(IterationCheckpointer, "save", record_plan)
    docs = make_docs_df(spark, ["some words", None])
    clean_df = drop_contaminated(docs, make_df(spark, "benchmark", []))
    assert rows(clean_df) == rows(docs)
    assert plans and not re.search("Python|Arrow|Pandas|Cartesian", "".join(plans))
