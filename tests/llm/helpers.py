"""Small made-up tables for the tests of text operators."""

from __future__ import annotations

import random

#: Words of two made-up languages.
SYLLABLES = {"aa": ["tor", "min", "sel", "dan", "wek"], "bb": ["oui", "çé", "laü", "ébo", "niq"]}


def prose(seed: int, words: int, lang: str = "aa") -> str:
    """Words made up of a language's syllables."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 4))) for _ in range(words))


def by_key(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
