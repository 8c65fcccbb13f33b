"""Helpers for building small test corpora from synthetic words."""

import random
from collections.abc import Iterable

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
SYLLABLES = "ba be bo da de do ka ke ko la le lo ma me mo na ne no ra re ro va ve vo zé zü".split()
# Texts that contain no words under any operator's tokenization rules.
BLANK_TEXTS = [None, "", " \t\n\x0b\x0c\r"]


def words(rng: random.Random, word_count: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(word_count)
    ]


def generate_prose(rng: random.Random, word_count: int) -> str:
    """Generate `word_count` random words, split into sentences and lines."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3], k=word_count)
    return "".join(
        word + separator for word, separator in zip(words(rng, word_count), separators)
    ).strip()


def document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def numbered(texts: Iterable[str | None]) -> list[tuple]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]
