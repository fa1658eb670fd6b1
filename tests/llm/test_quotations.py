"""Tests for reconstructing conversation threads from quoted text alone. All messages are synthetic."""

from __future__ import annotations

import textwrap

from footfall.llm.quotations import link_conversations, parse_message
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_stored_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

MESSAGE_SCHEMA = "message_id bigint, text string"
LINK_COLUMNS = ["message_id", "parent_id", "conversation_id", "reply_depth", "position"]
QUESTION = "Where did we put the spare keys? I looked in every drawer of the kitchen."
ANSWER = "They hang behind the cellar door."


def quote_text(text: str) -> str:
    return textwrap.indent(text, "> ", lambda line: True)


def test_parses_quote_levels_and_attribution_lines():
    text = "On Monday, Sam wrote:\n\n> Am Sonntag schrieb Kim:\n> > a b\n>>c\n> d e\nMy answer.\nShe wrote:\n\nx > y"
    body, passages = parse_message(text, 2)
    assert body == "My answer.\nShe wrote:\n\nx > y"
    assert [(level, word_count) for _, level, word_count in passages if level] == [
        (2, 3),
        (1, 2),
    ]


def test_passage_hash_ignores_wrapping_case_and_punctuation():
    _, original = parse_message(QUESTION, 4)
    _, quoted = parse_message(
        quote_text(textwrap.fill(QUESTION.upper().replace("IN ", "in,  "), 20)), 4
    )
    assert [digest for digest, *_ in original] == [digest for digest, *_ in quoted]


def test_links_replies_to_parents(spark, both_plans):
    long_text = generate_text("long", 20_000)
    messages = [
        (1, QUESTION, QUESTION, None, 1, 0, 0),
        (2, f"Kim wrote:\n{quote_text(QUESTION)}\n\n{ANSWER}", ANSWER, 1, 1, 1, 1),
        (
            3,
            f"Found them.\n\n{quote_text(quote_text(QUESTION))}\n{quote_text(ANSWER)}",
            "Found them.",
            2,
            1,
            2,
            3,
        ),
        (
            4,
            "> I looked in every drawer\n> of the kitchen.\nAll of them?",
            "All of them?",
            1,
            1,
            1,
            2,
        ),
        (5, "> Nobody ever wrote this sentence.\nOdd.", "Odd.", None, 5, 0, 0),
        (6, f"> Found them.\n{quote_text(long_text)}", "", None, 6, 0, 0),
        (7, long_text, long_text, None, 7, 0, 0),
        (8, quote_text(long_text), "", 7, 7, 1, 1),
        (8, quote_text(long_text), "", 7, 7, 1, 1),
        (9, None, "", None, 9, 0, 0),
        (None, f"{quote_text(ANSWER)}\nNo id.", "No id.", None, None, None, None),
    ]
    linked_df = link_conversations(
        add_conflicting_columns(
            create_stored_df(spark, [row[:2] for row in messages], MESSAGE_SCHEMA)
        )
    )
    assert_same_rows(
        linked_df.select("text", *LINK_COLUMNS).collect(),
        [(row[2], row[0], *row[3:]) for row in messages],
    )
    assert_conflicting_columns_preserved(linked_df)


def test_links_on_short_paragraph_unless_longer_passage_matches_at_same_level(spark):
    greetings = "Hello to all\n\nMany thanks again\n\nSee you soon"
    messages = [
        (1, "Is it ready?", None),
        (2, "> Is it ready?\nNot yet.", 1),
        (3, f"{ANSWER}\n\n{greetings}", None),
        (4, greetings, None),
        (5, quote_text(f"{ANSWER}\n\n{greetings}") + "\nFound them.", 3),
        (6, f"{quote_text(quote_text(ANSWER))}\n> Found them.\nSure?", 5),
        (7, "> Sure?\nSure.\n\n---", 6),
        (8, "> ---\n>\n> Not yet. Nobody ever wrote this sentence.", None),
    ]
    linked_df = link_conversations(
        create_stored_df(spark, [row[:2] for row in messages], MESSAGE_SCHEMA)
    )
    assert_same_rows(
        linked_df.select("message_id", "parent_id").collect(),
        [(row[0], row[2]) for row in messages],
    )


def test_handles_deep_threads_wide_threads_and_repeated_root_text(
    spark, large_scale_plans
):
    deep_thread = [
        (i, f"{quote_text(generate_text(i - 1, 9))}\n{generate_text(i, 9)}")
        for i in range(20)
    ]
    wide_thread = [(100, ANSWER), *((i, quote_text(ANSWER)) for i in range(101, 200))]
    repeated_threads = [
        (i, quote_text(QUESTION) if i % 2 else QUESTION) for i in range(200, 300)
    ]
    expected = [(i, i - 1 if i else None, 0, i, i) for i in range(20)]
    expected += [
        (100, None, 100, 0, 0),
        *((i, 100, 100, 1, i - 100) for i in range(101, 200)),
    ]
    for root_id in range(200, 300, 2):
        expected += [
            (root_id, None, root_id, 0, 0),
            (root_id + 1, root_id, root_id, 1, 1),
        ]
    linked_df = link_conversations(
        create_stored_df(
            spark, deep_thread + wide_thread + repeated_threads, MESSAGE_SCHEMA
        )
    )
    assert_same_rows(linked_df.select(LINK_COLUMNS).collect(), expected)


def test_empty_input_returns_no_conversations(spark):
    assert (
        link_conversations(create_stored_df(spark, [], MESSAGE_SCHEMA)).collect() == []
    )
