"""Reconstruct conversations for chat model training from message threads with quoted replies."""

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.characters import to_python_strings
from emberline.llm.steps import stored_result
from emberline.llm.tasks import map_cells, with_computed_columns
from emberline.operators.running import with_running_totals
from emberline.sources.scratch import materialize

QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*+>)*+")
ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|said|schrieb|écrit|escribió)\b.{0,80}:\s*$"
)
SENTENCE_BREAK_PATTERN = re.compile(r"[.!?](?:\s|$)|[。！？]|\n[ \t\r]*+\n")
WORD_PATTERN = re.compile(r"\w+")

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

MESSAGE_KEY = ["thread", "number"]
_POSITION_KEY = ["thread", "place"]
_QUOTE_KEY = [*MESSAGE_KEY, "level"]
_SENTENCE_KEY = ["thread", "sentence"]

# Reply chains are resolved in memory within blocks of this many messages per thread.
_MESSAGES_PER_BLOCK = 256


@stored_result
def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message (`conv_id`, `turn`, `role`, `text`) to the parent it replies to.

    Lines starting with `>` are quotes, and the number of markers gives the nesting level. Quoted
    sentences are hashed, ignoring case, punctuation and line breaks, and joined to earlier messages
    in the same `conv_id` that contain them unquoted. Each quote level is attributed to the message
    containing the most of its words, even if some appeared elsewhere first. Ties go to the latest
    message that introduced one of the sentences, otherwise to the earliest message. A message's
    parent is the source of its outermost linked level. It falls back to the message that others
    quote one level deeper than it, and then to the previous message.

    The first reply to a message continues its conversation, and each later reply starts a new
    `branch`. Returns one row per message: `conv_id`, `turn`, `role`, `text` with quotes and
    attribution lines stripped, its zero-based `number` in the thread, its `parent` number, `branch`
    (the number of the branch's first message), `position` within the branch, and the counts of
    quoted sentences (`n_quoted`) and of those linked to a source (`n_linked`).

    Input rows are deduplicated. Rows with a null `conv_id` form one thread. Null turns sort first,
    equal turns are ordered by content hash, and null text is treated as empty.
    """
    content_hash = F.xxhash64("role", "text", F.isnull("role"), F.isnull("text")).alias(
        "content"
    )
    key_cols = F.struct("conv_id").alias("thread"), F.struct(
        "turn", content_hash
    ).alias("place")
    parsed = materialize(
        with_computed_columns(
            messages.select(*key_cols, "role", "text"),
            ["text"],
            _parse_messages,
            "text string, passages array<struct<level: int, sentence: string, words: int>>",
        )
        .withColumn("passages", F.transform("passages", _hash_sentence))
        .withColumn(
            "n_quoted", F.size(F.filter("passages.level", lambda level: level > 0))
        )
    )
    distinct_keys = materialize(parsed.select(_POSITION_KEY).distinct())
    numbered = materialize(
        with_running_totals(
            distinct_keys, ["thread"], ["place"], {"number": (F.sum, F.lit(1))}
        )
    )
    passages = parsed.select(*_POSITION_KEY, "passages").dropDuplicates(_POSITION_KEY)
    sources = materialize(
        _find_quote_sources(materialize(passages.join(numbered, _POSITION_KEY)))
    )
    parents = materialize(_resolve_parents(numbered, sources))
    return (
        parsed.drop("passages")
        .dropDuplicates(_POSITION_KEY)
        .join(parents.join(_assign_branches(parents), MESSAGE_KEY), _POSITION_KEY)
        .select(
            *("thread.conv_id", "place.turn", "role", "text", "number", "parent"),
            *("branch", "position", "n_quoted", "n_linked"),
        )
    )


def format_conversations(
    linked: DataFrame, *, max_turns: int = 200, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Group `link_replies` output into conversations where each turn replies to the previous one.

    Returns `conv_id`, `branch`, `part`, `follows` (the parent of the part's first message), the
    ordered `turns`, `n_turns`, `n_quoted`, `n_linked`, and `text` (each turn's role and text
    rendered with `template`). Branches longer than `max_turns` are split into multiple parts, so
    every message appears exactly once. A null role is rendered as `unknown`.
    """
    rendered = F.format_string(template, F.coalesce("role", F.lit("unknown")), "text")
    turn = F.struct("position", "parent", "turn", rendered.alias("text"))
    return (
        linked.groupBy(
            "conv_id", "branch", F.expr(f"position DIV {max_turns:d}").alias("part")
        )
        .agg(
            F.sort_array(F.collect_list(turn)).alias("messages"),
            *(F.sum(name).alias(name) for name in ("n_quoted", "n_linked")),
        )
        .select(
            *("conv_id", "branch", "part"),
            F.col("messages.parent")[0].alias("follows"),
            F.col("messages.turn").alias("turns"),
            F.size("messages").alias("n_turns"),
            *("n_quoted", "n_linked"),
            F.array_join("messages.text", "").alias("text"),
        )
    )


def _parse_messages(batch: pa.RecordBatch) -> dict:
    messages = [
        list(_split_quote_blocks(text)) for text in to_python_strings(batch["text"])
    ]
    return {
        "text": [
            "\n".join(text for level, text in blocks if level == 0 and text)
            for blocks in messages
        ],
        "passages": [
            [
                (level, " ".join(words), len(words))
                for level, text in blocks
                for words in map(
                    WORD_PATTERN.findall, SENTENCE_BREAK_PATTERN.split(text.lower())
                )
                if words
            ]
            for blocks in messages
        ],
    }


def _split_quote_blocks(message: str) -> Iterator[tuple[int, str]]:
    """Yield `(level, text)` for each block of consecutive lines at the same quote level."""
    lines = []
    for line in message.split("\n"):
        prefix = QUOTE_PREFIX_PATTERN.match(line).group()
        lines.append((prefix.count(">"), line[len(prefix) :]))
    blocks = [
        (level, [text for _, text in group])
        for level, group in groupby(lines, lambda line: line[0])
    ]
    for (level, block_lines), (next_level, _) in zip(blocks, [*blocks[1:], (0, [])]):
        text = "\n".join(block_lines).rstrip()
        earlier_lines, _, last_line = text.rpartition("\n")
        if next_level > level and ATTRIBUTION_PATTERN.search(last_line):
            text = earlier_lines.rstrip()
        yield level, text.lstrip("\r\n")


def _hash_sentence(passage: Column) -> Column:
    return passage.withField("sentence", F.xxhash64(passage["sentence"]))


def _find_quote_sources(numbered: DataFrame) -> DataFrame:
    """Return the `source` message and matched sentence count for each message and quote `level`."""
    passages = numbered.select(*MESSAGE_KEY, F.inline("passages"))
    unquoted = passages.filter("level = 0").select(
        *_SENTENCE_KEY, F.col("number").alias("source")
    )
    sentence_sources = materialize(unquoted.distinct())
    sentence_stats = materialize(
        sentence_sources.groupBy(_SENTENCE_KEY).agg(
            F.min("source").alias("first"), F.count("*").alias("copies")
        )
    )
    quoted = materialize(
        passages.filter("level > 0")
        .join(sentence_stats, _SENTENCE_KEY)
        .filter("first < number")
    )
    ambiguous = quoted.filter("copies > 1")

    def match_ambiguous_sentences(candidates: DataFrame) -> DataFrame:
        pairs = ambiguous.join(
            candidates.select(*_QUOTE_KEY, "source").distinct(), _QUOTE_KEY
        )
        return pairs.join(sentence_sources, [*_SENTENCE_KEY, "source"], "left_semi")

    first_sources = quoted.withColumn("source", F.col("first"))
    initial_best = materialize(
        first_sources.unionByName(
            match_ambiguous_sentences(first_sources).filter("first < source")
        )
        .groupBy(*_QUOTE_KEY, "source")
        .agg(
            F.sum("words").alias("words"),
            F.expr("count_if(first = source)").alias("n_linked"),
        )
        .groupBy(_QUOTE_KEY)
        .agg(
            F.max(F.struct("words", "source")).alias("best"),
            F.sum("n_linked").alias("n_linked"),
        )
    )
    # Prefix filtering: to beat the initial best match, a message must contain one of the quote's
    # rarer sentences. The many messages sharing a footer are skipped unless it alone could win.
    frequency_window = Window.partitionBy(_QUOTE_KEY).orderBy(
        F.desc("copies"), "sentence"
    )
    alternatives = (
        ambiguous.withColumn("reached", F.sum("words").over(frequency_window))
        .join(initial_best, _QUOTE_KEY)
        .filter("reached > best.words")
        .join(sentence_sources, _SENTENCE_KEY)
        .filter("source < number")
    )
    best_alternative = (
        match_ambiguous_sentences(alternatives)
        .groupBy(*_QUOTE_KEY, "source")
        .agg(F.sum("words").alias("words"))
        .groupBy(_QUOTE_KEY)
        .agg(F.max(F.struct("words", -F.col("source"), "source")).alias("rival"))
    )
    source = F.expr("IF(rival.words > best.words, rival.source, best.source) AS source")
    return initial_best.join(best_alternative, _QUOTE_KEY, "left").select(
        *_QUOTE_KEY, source, "n_linked"
    )


def _resolve_parents(numbered: DataFrame, sources: DataFrame) -> DataFrame:
    quoted_parents = sources.groupBy(MESSAGE_KEY).agg(
        F.min_by("source", "level").alias("quoted"), F.sum("n_linked").alias("n_linked")
    )
    level_window = Window.partitionBy(MESSAGE_KEY).orderBy("level")
    implied_parents = (
        sources.withColumn(
            "beneath", F.lead(F.struct("level", "source")).over(level_window)
        )
        .filter("beneath.level = level + 1 AND beneath.source < source")
        .groupBy("thread", F.col("source").alias("number"))
        .agg(F.max("beneath.source").alias("implied"))
    )
    parent = F.coalesce("quoted", "implied", F.expr("nullif(number - 1, -1)"))
    return (
        numbered.join(quoted_parents, MESSAGE_KEY, "left")
        .join(implied_parents, MESSAGE_KEY, "left")
        .select(*numbered.columns, parent.alias("parent"), "n_linked")
        .fillna(0, "n_linked")
    )


def _assign_branches(parents: DataFrame) -> DataFrame:
    """Assign each message's `branch` and `position`, first per block, then by pointer jumping."""
    first_replies = (
        parents.filter("parent IS NOT NULL")
        .groupBy("thread", "parent")
        .agg(F.min("number").alias("number"))
    )
    cell = F.xxhash64("thread", F.expr(f"number DIV {_MESSAGES_PER_BLOCK}"))
    edges = (
        parents.select(MESSAGE_KEY)
        .join(first_replies, MESSAGE_KEY, "left")
        .withColumn("cell", cell)
    )
    thread_type = parents.schema["thread"].dataType.simpleString()
    schema = f"thread {thread_type}, number bigint, branch bigint, position bigint, open boolean"
    ancestors = map_cells(edges, _resolve_block_ancestors, schema)
    while not ancestors.filter("open").isEmpty():
        next_hops = ancestors.toDF(
            "thread", "branch", "further", "distance", "still_open"
        )
        advanced = (
            ancestors.filter("open")
            .join(next_hops, ["thread", "branch"])
            .selectExpr(*MESSAGE_KEY, "further", "position + distance", "still_open")
        )
        ancestors = materialize(ancestors.filter("NOT open").union(advanced))
    return ancestors


def _resolve_block_ancestors(batch: pa.RecordBatch) -> dict:
    """Find each message's furthest known branch ancestor, flagged `open` if outside the block."""
    batch = batch.sort_by("number")
    threads = batch["thread"].field(0).to_pylist()
    numbers = batch["number"].to_pylist()
    parents = batch["parent"].to_pylist()
    ancestors = {}
    for thread, number, parent in zip(threads, numbers, parents):
        if parent is None:
            ancestors[thread, number] = number, 0, False
        else:
            branch, position, is_open = ancestors.get(
                (thread, parent), (parent, 0, True)
            )
            ancestors[thread, number] = branch, position + 1, is_open
    columns = dict(
        zip(("branch", "position", "open"), map(np.array, zip(*ancestors.values())))
    )
    return {"thread": batch["thread"], "number": batch["number"], **columns}
