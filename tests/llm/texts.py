"""Small documents for the text operators. All of it is made up for the tests,
secrets and personal data included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba co du fe gi ha lo mu ne pi ra so tu ve wi za".split()


def prose(seed: int, n_words: int) -> str:
    """Invented sentences, one per line and a half."""
    r, out = random.Random(seed), []
    while len(out) < n_words:
        sentence = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(4, 12))]
        sentence[0], sentence[-1] = sentence[0].capitalize(), sentence[-1] + "."
        out += sentence
    text = " ".join(out[:n_words])
    return text.replace(". ", ".\n", 3)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny, very long, repeated, non-ASCII and double-spaced texts."""
    return [None, "", " \n\t ", "one", "two words", prose(1, 40), prose(1, 40), "a" * 200_000, prose(2, 30_000),
            "Ünï cödé \U0001f600 wörds\x0bhere  twice   thrice \n \r\n end ", "x y z " * 300,
            "<|endoftext|> 'S it's ſecret", "\n".join(["same line here"] * 30), prose(3, 19), prose(4, 21)]


def frame(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents of ``texts`` with columns whose names clash with results."""
    rows = [(i, t, "en", None, i, True, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "kept boolean, document string")
