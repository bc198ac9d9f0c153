"""Made-up prose for tests."""

from __future__ import annotations

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing near old river stones at dawn".split()


def prose(seed: int, words: int) -> str:
    """Made-up text that differs for each seed."""
    return " ".join(WORDS[(seed * 7 + n * n + n * seed) % len(WORDS)] + str(seed % 7 if n % 5 == 0 else "") for n in range(words))
