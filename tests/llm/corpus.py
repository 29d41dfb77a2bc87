"""Synthetic documents and pure-Python reference implementations for testing text operators."""

import random
import re
import unicodedata
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession

from emberline.sources.scratch import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two WORDS",
    " \t lead and trail \r\n",
    "--- !!! ---\n***",
    "nul\0byte\x1c and\xa0no-break space \x85 here\x0bthere\x0c",
    "İstanbul ÉCOLE straße ΟΔΟΣ é ǅ ſ K",
    "日本語のテキスト。空白なし🙂🙂 𝒳 \U000e0041",
    "a ▁marker ▁▁ and   three spaces",
    "it's 1,234.50 <|endoftext|> isn't it?! <s> x.'s",
    "a" * 3000,
]

_SYLLABLES = "ba ko ri tum sel an dor e li mu nef ost pa qui ver zo".split()
_STOP_WORDS = "the of and a to in is it".split()


def prose(rng: random.Random, words: int) -> str:
    """Generate one line of synthetic text in which about a third of the words are stop words."""

    def generate_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.33 else rare_word

    return " ".join(generate_word() for _ in range(words))


def generate_article(rng: random.Random, lines: int = 4, words: int = 25) -> str:
    return "\n".join(f"{prose(rng, words).capitalize()}." for _ in range(lines))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with IDs from 0, out of order across several partitions."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_local_df(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in sorted(rows, key=lambda row: row.doc_id)}


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalize_words(text: str | None) -> list[str]:
    runs = groupby(
        text or "", lambda character: unicodedata.category(character)[0] in "LMN"
    )
    return [
        "".join(character.lower()[0] for character in run)
        for is_word, run in runs
        if is_word
    ]
