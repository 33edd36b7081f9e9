"""Tests for the BPE tokenizer: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import sys
import unicodedata
from array import array

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import bpe, queries
from tagtide.llm.bpe import SPLIT_PATTERN, PieceEncoder, Tokenizer, read_ranks
from tests.building import read_rows
from tests.comparing import rows


def _build_encoders(ranks):
    piece_encoder = PieceEncoder(ranks)
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text):
        return list(
            array(
                "i",
                b"".join(piece_encoder[p] for p in regex.findall(SPLIT_PATTERN, text)),
            )
        )

    return encode, reference_encoding.encode_ordinary


@pytest.fixture(scope="module")
def encoders():
    return _build_encoders(read_ranks())


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("aeilnst' \n\x1c\x85=-01")
)
def test_matches_tiktoken_on_arbitrary_text(encoders, text):
    encode, reference_encode = encoders
    assert encode(text) == reference_encode(text)


@pytest.mark.parametrize("unit", ["a", "ab", " ", "=", "0", "é", "😀", "<|endoftext|>"])
def test_matches_tiktoken_on_long_repetitions(encoders, unit):
    encode, reference_encode = encoders
    for repeats in (63, 64, 65, 5001):
        assert encode(unit * repeats) == reference_encode(unit * repeats)


def test_matches_tiktoken_with_tokens_unreachable_by_merges():
    rng = random.Random(3)
    for _ in range(30):
        multibyte_tokens = {
            "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(40)
        }
        tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
            sorted(multibyte_tokens), len(multibyte_tokens)
        )
        encode, reference_encode = _build_encoders(
            {token: rank for rank, token in enumerate(tokens)}
        )
        for _ in range(100):
            text = "".join(rng.choices("abc", k=rng.randint(1, 30)))
            assert encode(text) == reference_encode(text)


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus"])
def test_round_trip_preserves_all_documents(spark, request, encoders, tables):
    def build_expected_row(doc):
        text = doc["text"] or ""
        ids = encoders[1](text)
        hash_inputs = (" ".join(map(str, ids)), text)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in hash_inputs),
        )

    data_dir = request.getfixturevalue(tables)
    actual = rows(queries.token_round_trip(spark, data_dir))
    assert sorted(actual, key=str) == sorted(
        map(build_expected_row, read_rows(data_dir, "documents")), key=str
    )


def test_matches_tiktoken_on_recent_unicode_letters_and_numbers(spark, encoders):
    alphanumeric_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_chars = [
        character
        for character in alphanumeric_chars
        if unicodedata.category(character) == "Cn"
    ]
    # An apostrophe attaches to a preceding symbol, but starts a new piece after a letter or number.
    texts = [
        " ".join(f"{character}'s" for character in recent_chars[n::50])
        for n in range(50)
    ]
    df = spark.createDataFrame(enumerate(["it's plain", *texts]), "n int, text string")
    ids_col = Tokenizer(spark, read_ranks()).encode("text")
    for _, text, actual_ids in rows(df.coalesce(1).select("n", "text", ids_col)):
        assert actual_ids == encoders[1](text)


def test_unknown_and_missing_ids_decode_to_null(spark):
    tokenizer = Tokenizer(spark, {bytes([byte]): byte for byte in range(256)})
    data = [
        (0, [104, 105]),
        (1, None),
        (2, []),
        (3, [104, 999]),
        (4, [None]),
        (5, [255]),
    ]
    ids_df = spark.createDataFrame(data, "n int, ids array<int>").coalesce(1)
    decoded = rows(ids_df.select("n", tokenizer.decode("ids")))
    assert [value for _, value in decoded] == [b"hi", None, b"", None, None, b"\xff"]


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="256"):
        Tokenizer(spark, {b"a": 0})


def test_cached_pieces_are_not_stored_as_python_objects():
    codec = bpe._Codec({bytes([byte]): byte for byte in range(256)}, SPLIT_PATTERN)
    texts = pa.array([" ".join(map(str, range(50_000)))])
    list(codec.encode_in_blocks([pa.array(["0 1"])]))
    blocks_before = sys.getallocatedblocks()
    list(codec.encode_in_blocks([texts]))
    assert sys.getallocatedblocks() - blocks_before < 5_000


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 2_000)
    codec = bpe._Codec(read_ranks(), SPLIT_PATTERN)
    rng = random.Random(4)
    texts = [
        " ".join(str(rng.randrange(300) ** 3) for _ in range(60)) for _ in range(20)
    ]
    for text in [*texts, "", "ab" * 3_000, *texts]:
        (ids,) = codec.encode_in_blocks([pa.array([text, ""])])
        assert ids.to_pylist() == [encoders[1](text), []]
        assert codec._pieces._known.nbytes <= 2_000
