"""Small made-up corpora and plain Python versions of the text rules, for the tests of this folder."""

from __future__ import annotations

import hashlib
import random
import re

SYLLABLES = "an the of re ti on er in at ou é ñ ß".split()


def invented_word(rng: random.Random) -> str:
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))


def invented_text(rng: random.Random, words: int) -> str:
    return "".join(invented_word(rng) + rng.choice([" ", " ", " ", "  ", ", ", "\n", "\t"]) for _ in range(words))


# Texts that are easy to get wrong: missing, empty, blank, one word, repeated rows, long ones, control characters.
ODD_TEXTS = [None, "", " \n\t", "One", "one", "\n\n", "a\x00b \x1f c", "ÀÉ é x   y", "<|endoftext|> x", "a " * 3000, "z" * 5000]


def documents(seed: int, n: int = 60, words: int = 80) -> list[tuple[int, str | None]]:
    """Random texts, exact and near copies of some, and the odd texts, each under its own id."""
    rng = random.Random(seed)
    texts: list[str | None] = [invented_text(rng, rng.randint(1, words)) for _ in range(n)]
    for _ in range(n // 2):
        copy = rng.choice(texts[:n]).split(" ")
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = invented_word(rng)
        texts.append(" ".join(copy))
    texts += ODD_TEXTS + ODD_TEXTS[:5]
    rng.shuffle(texts)
    return list(enumerate(texts))


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()
