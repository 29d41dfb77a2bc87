"""Tests for quote-based thread reconstruction. All messages defined here are synthetic."""

import random

from emberline.llm import queries
from emberline.llm.quote_threads import format_conversations, link_replies
from emberline.sources.scratch import create_local_df
from tests.llm.corpus import prose

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
LONG_ANSWER = "Use a bigger pot. Then wait for the\nwater to boil."


def test_links_thread_with_nested_rewrapped_and_unmatched_quotes(spark):
    texts = [
        "How do I cook rice? Mine burns.",
        "Is pasta easier?",
        LONG_ANSWER,
        "On Monday, Kim wrote:\n> Sam wrote:\n> > how do I\n>> cook RICE\n>\n"
        "> Then wait for\n> the water to boil!\n\nThanks.\n> Use a bigger pot.\n  I have none.",
        " > Is pasta easier?\r\nYes.",
        "> Words that nobody here said.\nWho said that?",
        "> Only later.\n> Mine burns.\nLower the heat, 1 > 0.",
        "Only later.",
    ]
    rows = [(1, 10 * i, "user", text) for i, text in enumerate(texts)]
    rows.append((2, 0, None, "> Mine burns.\nWrong thread."))

    linked_df = link_replies(create_local_df(spark, rows, TURN_SCHEMA))

    columns = ["text", "parent", "branch", "position", "n_quoted", "n_linked"]
    assert linked_df.orderBy("conv_id", "turn").select(columns).collect() == [
        (texts[0], None, 0, 0, 0, 0),
        (texts[1], 0, 0, 1, 0, 0),
        (LONG_ANSWER, 0, 2, 0, 0, 0),
        ("Thanks.\n  I have none.", 2, 2, 1, 3, 3),
        ("Yes.", 1, 0, 2, 1, 1),
        ("Who said that?", 4, 0, 3, 1, 0),
        ("Lower the heat, 1 > 0.", 0, 6, 0, 2, 1),
        ("Only later.", 6, 6, 1, 0, 0),
        ("Wrong thread.", None, 0, 0, 1, 0),
    ]
    conversations_df = format_conversations(
        linked_df, max_turns=3, template="[%s] %s "
    ).filter("branch = 0")
    assert sorted(
        conversations_df.select("conv_id", "part", "follows", "turns", "text").collect()
    ) == [
        (
            1,
            0,
            None,
            [0, 10, 40],
            f"[user] {texts[0]} [user] Is pasta easier? [user] Yes. ",
        ),
        (1, 1, 4, [50], "[user] Who said that? "),
        (2, 0, None, [0], "[unknown] Wrong thread. "),
    ]


def test_links_quote_to_source_message_despite_long_shared_footer(spark):
    footer = f"{prose(random.Random(2), 30)}."
    bodies = [
        "Welcome.",
        "Use rice.",
        "Add salt.",
        "Use rice. Add salt.",
        "Use rice. Add salt. Stir.",
        f"> Add salt.\n> {footer}\nHow much?",
        f"> Use rice. Add salt.\n> {footer}\nBoth?",
        f"> Welcome. How much?\n> {footer}\nA pinch.",
        f"> {footer}\nWhat is this?",
    ]
    rows = [(1, turn, "user", f"{body}\n{footer}") for turn, body in enumerate(bodies)]

    linked_df = (
        link_replies(create_local_df(spark, rows, TURN_SCHEMA))
        .filter("n_quoted > 0")
        .orderBy("number")
    )

    assert linked_df.select("parent", "n_linked").collect() == [
        (2, 2),
        (3, 3),
        (5, 3),
        (0, 1),
    ]


def test_reconstructs_long_thread_across_blocks(spark, as_if_large):
    rng = random.Random(1)
    bodies = [f"{prose(rng, 5)} {turn}." for turn in range(3000)]
    rows = [(7, 0, "user", bodies[0])]
    expected = [(bodies[0], None, 0, 0)]
    seen_parents = set()
    for turn in range(1, len(bodies)):
        parent = rng.randrange(turn) if turn > 1500 and rng.random() < 0.3 else turn - 1
        rows.append((7, turn, "user", f"> {bodies[parent]}\n{bodies[turn]}"))
        *_, branch, position = expected[parent]
        branch_and_position = (
            (turn, 0) if parent in seen_parents else (branch, position + 1)
        )
        expected.append((bodies[turn], parent, *branch_and_position))
        seen_parents.add(parent)

    linked_df = link_replies(
        create_local_df(spark, rng.sample(rows, len(rows)), TURN_SCHEMA)
    )

    actual_df = linked_df.orderBy("number").select(
        "text", "parent", "branch", "position"
    )
    assert actual_df.collect() == expected
    parts = [row.turns for row in format_conversations(linked_df).collect()]
    assert max(map(len, parts)) == 200
    assert sorted(turn for turns in parts for turn in turns) == list(range(3000))


def test_handles_nulls_ties_duplicates_and_long_messages(spark):
    long_text = "Word after word. " * 50_000
    rows = [
        (None, None, None, None),
        (None, 1, "user", "Hello."),
        (None, 1, "user", "Hello."),
        (None, 2, "user", ""),
        (None, 2, "bot", ">" * 100_000),
        (None, 3, "bot", f"> hello\n{long_text}"),
    ]
    linked_df = link_replies(create_local_df(spark, rows, TURN_SCHEMA)).orderBy(
        "number"
    )
    assert linked_df.select("conv_id", "turn", "text", "parent").collect() == [
        (None, None, "", None),
        (None, 1, "Hello.", 0),
        (None, 2, "", 1),
        (None, 2, "", 2),
        (None, 3, long_text.strip(), 1),
    ]


def test_empty_input_with_extra_columns_returns_no_conversations(spark):
    messages_df = create_local_df(
        spark, [], f"{TURN_SCHEMA}, thread int, number int, passages int, _work int"
    )
    assert format_conversations(link_replies(messages_df)).count() == 0


def test_conversations_without_quotes_preserve_turn_order(spark, sample_dir):
    expected = {}
    for row in (
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
        .orderBy("turn")
        .collect()
    ):
        formatted_turn = f"<|im_start|>{row.role}\n{row.text}<|im_end|>\n"
        expected[row.conv_id] = expected.get(row.conv_id, "") + formatted_turn
    result = (
        queries.chat_conversations(spark, sample_dir)
        .select("conv_id", "text")
        .collect()
    )
    assert sorted(result) == sorted(expected.items())
