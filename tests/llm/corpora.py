"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.functions.frames import create_local_df

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 !!",
    "  Two  spaces,\ttabs.\r\nIt's  ÉTÉ 　 <|endoftext|>  <s> ▁mark\x00nul ",
    "漢字とかな、emoji 🙂🙂 и кириллица \U0010fffd",
    "ab" * 6_000,
    " ".join(f"word{number % 1_009}x{number % 13}" for number in range(20_000)),
]

# Includes a duplicate row, the minimum and maximum 64-bit ids, and a null id.
EDGE_CASE_ROWS: list[Row] = [
    *enumerate(EDGE_CASE_TEXTS),
    (5, EDGE_CASE_TEXTS[5]),
    (-(2**63), "first"),
    (2**63 - 1, "last"),
    (None, "no id"),
]

# Column names that the operators use internally, to test for name collisions.
CLASHING_COLUMNS = [
    "key",
    "count",
    "score",
    "grade",
    "found",
    "verdict",
    "ids",
    "set_id",
    "text_hash",
    "stays",
    "row",
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text``, extra string columns and ``CLASHING_COLUMNS``."""
    column_names = ["doc_id", "text", *extra_columns]
    schema = ", ".join(
        ["doc_id long", *(f"{name} string" for name in column_names[1:])]
    )
    df = create_local_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    ).coalesce(3)
    return df.withColumns({name: F.lit("unrelated") for name in CLASHING_COLUMNS})


def generate_vocabulary(syllables: str, size: int) -> list[str]:
    rng = random.Random(syllables)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(size)
    ]


WORDS = generate_vocabulary("ba ko mi tur sen la dri vo pe nash", 600)


def sample_words(
    rng: random.Random, length: int, words: Sequence[str] = WORDS
) -> list[str]:
    """Sample words from a Zipf distribution."""
    return rng.choices(words, [1 / rank for rank in range(1, len(words) + 1)], k=length)


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        num_removed = rng.randint(0, 1)
        words[index : index + num_removed] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(1 - num_removed, 1)
    return words


def split_words(text: str | None, lower_case: bool = True) -> list[str]:
    data = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (data.lower() if lower_case else data).decode()
    )


def sort_rows(rows: Iterable) -> list:
    """Return rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
