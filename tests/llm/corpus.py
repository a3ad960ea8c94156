"""Helpers for small test corpora. All texts, names, addresses and credentials are synthetic."""

import random

from panelgauge.runtime import create_local_dataframe

SYLLABLES = "the an re on in er st ing ou ble tion wh ea nd ly es".split()

# Null, empty and blank texts, unusual whitespace, combining marks, non-BMP characters, a long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n ",
    "one",
    "a\x0bb\x0cc\x1cd e f\x85g\0h  ",
    "﻿École İstanbul 😀😀 é 漢字。\n\nSAME line.\nSAME line.\n",
    "word " * 30_000 + "x" * 100_000,
]


def generate_text(seed: int, num_words: int, syllables=SYLLABLES) -> str:
    """Generate `num_words` synthetic words in sentences, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (position % 9 == 8) for position, word in enumerate(words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at `positions` with placeholders that occur nowhere else in the text."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


def make_documents_df(spark, rows, **extra_cols: str):
    """Build a two-partition DataFrame of `doc_id` and `text`, with extra constant columns."""
    df = create_local_dataframe(spark, rows, "doc_id BIGINT, text STRING").coalesce(2)
    return df.selectExpr(
        "*", *[f"'{value}' AS {name}" for name, value in extra_cols.items()]
    )
