"""Synthetic text data and helpers for the corpus tests."""

import random
from collections import Counter

from pyspark.sql import DataFrame

WORDS = {
    "en": "the of and which with that this house water through night little thought where people "
    "should other their would before young right world between another morning window",
    "de": "der die und nicht sich auch über zwischen schön mädchen straße müssen vielleicht eine "
    "zeitung wirklich sprechen geschichte fenster während können durch zurück ich",
    "fr": "le les et une dans pour avec être très château beaucoup peut-être déjà français où "
    "aujourd'hui fenêtre quelque toujours heureux nous vous leur après",
    "ru": "и в не на что это человек время который говорить большой только может жизнь",
    "uk": "і що це людина який говорити великий тільки може життя їхній єдиний ґанок від",
}


def make_prose(seed: int, words: int = 60, lang: str = "en", lines: int = 1) -> str:
    """Generate lines of sentences by randomly sampling words from a language's vocabulary."""
    rng = random.Random(seed)
    vocabulary = WORDS[lang].split()

    def make_line(num_words: int) -> str:
        sampled_words = rng.choices(vocabulary, k=num_words)
        sentences = (
            " ".join(sampled_words[start : start + 9])
            for start in range(0, num_words, 9)
        )
        return " ".join(f"{sentence.capitalize()}." for sentence in sentences)

    return "\n".join(make_line(words // lines) for _ in range(lines))


LONG_TEXT = make_prose(99, words=400_000, lines=2000)

# Null and blank texts, a text longer than one batch, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "12 345 !?"),
    (905, LONG_TEXT),
    (906, make_prose(906)),
    (906, make_prose(906)),
    (907, make_prose(907)),
    (907, make_prose(908) + " naïve 漢字 🙂\x00"),
    (None, make_prose(909)),
    (-5, "x"),
]


def to_multiset(rows: DataFrame | list) -> Counter:
    """Convert a DataFrame or list of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
