"""Tests for quote-based reply linking and thread ordering. All messages are synthetic."""

import random

import pytest

from tagtide.llm import queries, reply_order
from tagtide.llm.chat import format_transcripts, thread_messages
from tagtide.llm.quotes import strip_quoted_lines
from tests.comparing import rows
from tests.llm.corpora import LONG_TEXT, make_df


def test_strips_quotes_and_attribution_lines():
    text = "Ann wrote:\r\n\r\n> Bo wrote:\n> > one\n >two\nI wrote:\n  a > b\n"
    assert strip_quoted_lines(text) == "I wrote:\n  a > b"


def test_threads_messages_and_formats_transcripts(spark):
    texts = [
        "Shall we meet on Friday? The office is closed then.",
        "Who has the key to the cellar?",
        "Ann wrote:\n> the OFFICE is\n> closed then.\nLet us use the café.",
        "The caretaker has it.",
        "> > Who has the key to the cellar?\n> The caretaker has it.\nThanks.",
        ">> Shall we meet on Friday?\n> Let us use the café.\nAgreed.",
        "> Nobody said this.\n> Said only later.\nHm.",
        "Said only later.",
    ]
    messages = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    other_conv_message = (2, 9, "user", "> Shall we meet on Friday?\nWrong room.")
    threads = thread_messages(
        make_df(spark, "conversations", [*messages, other_conv_message])
    )
    assert rows(threads.drop("role")) == [
        (1, 0, 0, None, 0, texts[0]),
        (1, 1, 2, 0, 1, "Let us use the café."),
        (1, 2, 5, 2, 2, "Agreed."),
        (1, 3, 1, None, 0, texts[1]),
        (1, 4, 3, 1, 1, texts[3]),
        (1, 5, 4, 3, 2, "Thanks."),
        (1, 6, 6, None, 0, "Hm."),
        (1, 7, 7, None, 0, texts[7]),
        (2, 0, 9, None, 0, "Wrong room."),
    ]
    assert rows(format_transcripts(threads, messages_per_part=6))[1] == (
        1,
        1,
        [6, 7],
        [None, None],
        "<|user|>\nHm.<|end|>\n<|user|>\nSaid only later.<|end|>",
    )


@pytest.mark.parametrize("in_one_piece", [1, 1000], ids=["walked", "gathered"])
def test_random_reply_trees_are_ordered_depth_first(spark, monkeypatch, in_one_piece):
    monkeypatch.setattr(reply_order, "MESSAGES_IN_ONE_PIECE", in_one_piece)
    rng, messages, expected = random.Random(6), [], []
    for conv_id, size in [(None, 5), (1, 1), (2, 2), (3, 120)]:
        parents = [
            None,
            *(rng.choice([None, 0, n - 1, rng.randrange(n)]) for n in range(1, size)),
        ]
        messages += [
            (conv_id, turn, "user", f"> message {parent}\nmessage {turn}")
            for turn, parent in enumerate(parents)
        ]

        def walk(parent, depth, parents=parents):
            for turn in (
                turn
                for turn, parent_turn in enumerate(parents)
                if parent_turn == parent
            ):
                yield turn, parent, depth
                yield from walk(turn, depth + 1)

        expected += [
            (conv_id, position, *node) for position, node in enumerate(walk(None, 0))
        ]
    rng.shuffle(messages)
    threads = thread_messages(make_df(spark, "conversations", messages))
    assert rows(threads.drop("role", "text")) == expected


def test_handles_edge_case_rows(spark, odd_corpus):
    null_id_row, valid_id_row = rows(queries.chat_transcripts(spark, odd_corpus))
    transcript = f"<|user|>\n{LONG_TEXT}<|end|>\n<|user|>\nToo long.<|end|>"
    assert null_id_row == (None, 0, [0, 1], [None, 0], transcript)
    assert valid_id_row[:4] == (1, 0, [None, 0, 1, 1], [None, None, 0, None])
    assert valid_id_row[4].split("<|end|>\n") == [
        "<|system|>\n",
        "<|user|>\nWhere is it?",
        "<|unknown|>\nHere.",
        "<|user|>\n<|end|>",
    ]
