"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row hash words score kept held_out n_tokens node count salt spans maybe_listed a.b".split()


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples; omitted trailing columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, name: str, rows: Iterable[Sequence], parts: int = 2
) -> DataFrame:
    return spark.createDataFrame(table(name, rows)).coalesce(parts)


def make_docs_df(
    spark: SparkSession, texts: Iterable[str | None], parts: int = 2
) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, "documents", enumerate(texts), parts)


def make_numbered_words(prefix: str, count: int, start: int = 0) -> str:
    """Return ``count`` distinct words, separated by spaces."""
    return " ".join(f"{prefix}{number}" for number in range(start, start + count))


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = rng.choice(["the", f"new{rng.random()}"])
        words[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, words[index]]]
        )
    return " ".join(words)


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all three tables, each with extra columns named after the operators' internal ones."""
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, []))
        for col_name in CONFLICTING_COLUMN_NAMES:
            arrow_table = arrow_table.append_column(
                col_name, pa.array([col_name] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


LEAKED_TEXT = make_numbered_words("question", 20)
LONG_TEXT = f"{make_numbered_words('long', 60_000)} {LEAKED_TEXT} MIT License token = 'made-up-4-the-test'"

EDGE_CASE_DOCUMENTS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "en"),
    (4, make_numbered_words("plain", 40), "en"),
    (4, make_numbered_words("plain", 40), "en"),
    (4, make_numbered_words("other", 40), "en"),
    (None, make_numbered_words("plain", 40), "en"),
    (None, make_numbered_words("nameless", 30), None),
    (-5, make_numbered_words("OTHER", 39), "en"),
    (
        2**63 - 1,
        f"{make_numbered_words('plain', 20)}\n\n{make_numbered_words('größer', 20)}",
        "de",
    ),
    (6, "no\xa0break here 😀 İstanbul \x00 ǅ", "de"),
    (7, "12345 !!!", "en"),
    (8, "x" * 100_000, "en"),
    (9, LONG_TEXT, "en"),
]
EDGE_CASE_BENCHMARK_ITEMS = [
    *[(1, LEAKED_TEXT)] * 2,
    (None, make_numbered_words("nameless", 9)),
    (2, None),
    (3, ""),
    (4, "12345"),
]
EDGE_CASE_MESSAGES = [
    (1, 0, "user", "Where is it?"),
    (1, 0, "user", "Where is it?"),
    (1, 1, None, "> Where is it?\nHere."),
    (1, 1, "user", None),
    (1, None, "system", ""),
    (None, 0, "user", LONG_TEXT),
    (None, 1, "user", f"> {LONG_TEXT}\nToo long."),
]
