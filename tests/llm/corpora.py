"""Small corpora and plain-Python readings of words, for tests. All texts are made up."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def plain_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def spaced_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """``n`` invented words with capitals, accents and punctuation here and there."""
    words = [f"w{int(vocabulary * rng.random() ** 2)}{rng.choice(['', '', '', 'é', 'É'])}" for _ in range(n)]
    return "".join(w + rng.choice([" "] * 8 + [", ", ".\n"]) for w in words).capitalize()


def documents(spark, texts, sources=("a",)):
    rows = [(i, text, "en", sources[i % len(sources)], len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " \n\t ", "...!?", "one", "ÉCOLE École école", "a\u00a0b c\u2003d", "x" * 3000, "na na " * 2000]
