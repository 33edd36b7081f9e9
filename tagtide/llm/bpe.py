"""Byte-level BPE encoding and decoding with a given vocabulary.

The encoder does not replay merges over a text. It relies on the BPE encoding being the only token
sequence that concatenates to the text and in which every adjacent pair is compatible, meaning that
applying the merges to the pair's bytes yields those same two tokens. An Aho-Corasick automaton
finds the longest token at each position, followed by a backtracking search. No match is tried
twice, so the running time is linear in the text length.
"""

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import accumulate, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tagtide.llm.batches import broadcast_with_worker_cache, slice_by_bytes
from tagtide.llm.corpus import sanitize_utf8

# Pre-tokenization pattern published with the 50k byte-level vocabularies. Merges never cross the
# boundaries of the pieces it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Code points of letters and numbers added after Unicode 16. ``regex`` recognizes them, but tiktoken
# treats them as symbols, so pre-tokenization must do the same to produce matching ids.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEW_CHARACTER = "[{}]".format(
    regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16)
)

_MAX_VOCABULARY_BYTES = 32 << 20
_BLOCK_BYTES = 1 << 20
_REMEMBERED_PAIRS = 1 << 20
_REMEMBERED_BYTES = 12 << 20
_ENCODED_PIECES = pa.schema({"piece": pa.string(), "ids": pa.binary()})


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read one base64 token and rank per line. Defaults to the 50k file in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    lines = (line.split() for line in file.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """Column functions that encode text to token ids and decode it back.

    Rows are processed independently, so document ids, duplicate rows and other columns have no
    effect. A token's id is its rank, and there are no special tokens.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if sum(map(len, ranks)) > _MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"the vocabulary is larger than {_MAX_VOCABULARY_BYTES} bytes"
            )
        self._codec = broadcast_with_worker_cache(
            spark, (dict(ranks), pattern), lambda data: _Codec(*data)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array."""
        get_codec = self._codec

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return get_codec().encode_in_blocks(batches)

        return bpe_encode(sanitize_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Returns null for a null array or any null or unknown id."""
        get_codec = self._codec

        @arrow_udf("binary")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and then decode in one Python worker, returning ``struct(ids, decoded)``."""
        get_codec = self._codec

        @arrow_udf("ids array<int>, decoded binary")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in get_codec().encode_in_blocks(batches):
                yield pa.StructArray.from_arrays(
                    [ids, get_codec().decode(ids)], ["ids", "decoded"]
                )

        return bpe_round_trip(sanitize_utf8(text))


class PieceEncoder:
    """Maps a pre-tokenized piece of text to its token ids, packed as 32-bit integers.

    Tokens are stored as Latin-1 strings (one character per byte) because the automaton operates
    on strings.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = {}
        for token in self._ranks:
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._next_shorter[token] = next(
                filter(self._ranks.__contains__, prefixes), None
            )
            if len(token) > 1:
                self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._compatible: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs_held = 0

    def __getitem__(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        tokens = (
            [latin1_piece]
            if latin1_piece in self._ranks
            else self._search(latin1_piece)
        )
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()

    def _search(self, latin1_piece: str) -> list[str]:
        """Tokenize a piece using a backtracking search.

        Only one compatible sequence reaches any given position, so a token that failed there once
        would fail again and ``candidates`` never needs to be reset.
        """
        candidates: list[str | None] = list(latin1_piece)
        for match_end, (offset, token) in (
            self._automaton.iter(latin1_piece) if self._automaton else ()
        ):
            candidates[match_end - offset] = token
        next_shorter = self._next_shorter
        compatible = self._compatible
        tokens = []
        prev_token = ""
        position = 0
        end = len(latin1_piece)
        while position < end:
            token = candidates[position]
            if token is None:
                position -= len(tokens.pop())
                prev_token = tokens[-1] if tokens else ""
                continue
            candidates[position] = next_shorter[token]
            is_compatible = compatible[prev_token].get(token)
            if is_compatible or (
                is_compatible is None and self._remember_pair(prev_token, token)
            ):
                tokens.append(token)
                prev_token = token
                position = position + len(token)
        return tokens

    def _remember_pair(self, left: str, right: str) -> bool:
        self._pairs_held = (self._pairs_held + 1) % _REMEMBERED_PAIRS
        if not self._pairs_held:
            self._compatible.clear()
        return self._compatible[left].setdefault(right, self._stay_apart(left, right))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether re-encoding the pair yields the same tokens. ``left`` may be empty."""
        parts, ranks = list(left + right), self._ranks
        while merges := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])


class _PieceCache:
    """Encodes arrays of pieces through an LRU cache limited to ``_REMEMBERED_BYTES``.

    Entries are stored in Arrow arrays. Python objects would use several times the memory, and a
    worker that is reused for other jobs would not reclaim all of it.
    """

    def __init__(self, encoder: PieceEncoder):
        self._encoder = encoder
        self._known = pa.record_batch([[], []], schema=_ENCODED_PIECES)

    def packed_ids(self, pieces: pa.Array) -> pa.Array:
        dict_encoded = pieces.dictionary_encode()
        dict_indices = pc.index_in(self._known["piece"], dict_encoded.dictionary)
        is_new = np.ones(len(dict_encoded.dictionary), bool)
        hit_indices = dict_indices.drop_null().to_numpy()
        is_new[hit_indices] = False
        new_pieces = dict_encoded.dictionary.filter(is_new)
        new_ids = pa.array(
            map(self._encoder.__getitem__, new_pieces.to_pylist()), pa.binary()
        )
        entries = pa.concat_batches(
            [
                self._known.filter(dict_indices.is_valid()),
                pa.record_batch([new_pieces, new_ids], schema=_ENCODED_PIECES),
                self._known.filter(dict_indices.is_null()),
            ]
        )
        self._known = entries
        while self._known.nbytes > _REMEMBERED_BYTES:
            self._known = self._known[: len(self._known) * 15 // 16]
        entry_indices = np.concatenate([hit_indices, np.flatnonzero(is_new)]).argsort()
        return entries["ids"].take(entry_indices).take(dict_encoded.indices)


class _Codec:
    """Encodes and decodes Arrow arrays."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._pattern = regex.compile(pattern)
        self._ranks = ranks
        self._ids = pa.array(ranks.values(), pa.int32())
        self._tokens = pa.array(ranks.keys(), pa.binary())

    @cached_property
    def _pieces(self) -> _PieceCache:
        return _PieceCache(PieceEncoder(self._ranks))

    def encode_in_blocks(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in slice_by_bytes(texts, _BLOCK_BYTES):
                yield self._encode(texts[block])
        pa.default_memory_pool().release_unused()

    def _encode(self, texts: pa.Array) -> pa.Array:
        has_new_characters = pc.match_substring_regex(texts, _NEW_CHARACTER).to_pylist()
        split_texts = map(self._split, texts.to_pylist(), has_new_characters)
        pieces_by_text = [pa.array(pieces, pa.string()) for pieces in split_texts]
        packed = self._pieces.packed_ids(pa.concat_arrays(pieces_by_text))
        piece_offsets = list(accumulate(map(len, pieces_by_text), initial=0))
        packed = pc.binary_join(
            pa.ListArray.from_arrays(piece_offsets, packed), b""
        ).to_pylist()
        id_offsets = list(accumulate((len(ids) // 4 for ids in packed), initial=0))
        return pa.ListArray.from_arrays(
            id_offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _split(self, text: str, has_new_characters: bool) -> list[str]:
        if not has_new_characters:
            return self._pattern.findall(text, concurrent=False)
        masked_text = regex.sub(_NEW_CHARACTER, "\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        tokens = self._tokens.take(pc.index_in(id_lists.flatten(), self._ids))
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
        return pc.binary_join(token_lists, pa.scalar(b""))
