"""Invented texts for the tests: nothing here is real."""

import random

SYLLABLES = {"aa": "ka lo mi ru ten sa vor".split(), "bb": "schu ei ng pf ück zer trö".split(), "cc": "ção nha lh ões qui dor bei".split()}


def word(draw: random.Random, lang: str = "aa") -> str:
    return "".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4)))


def text(draw: random.Random, words: int, lang: str = "aa") -> str:
    return " ".join(word(draw, lang) for _ in range(words))


def edited(draw: random.Random, source: str, share: float) -> str:
    """source with a share of its words replaced."""
    return " ".join(word(draw) if draw.random() < share else w for w in source.split(" "))
