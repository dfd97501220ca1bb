"""Splits a text into the pieces that byte-level BPE vocabularies merge within.

The pieces are contractions, and runs of letters, numbers or other signs with
at most one space before them, and white space. The pattern's Unicode classes
are spelled out for the standard ``re`` module, which runs this pattern about
three times as fast as engines that know ``\\p{L}``.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache

# Characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _pattern(letters: str, numbers: str) -> re.Pattern:
    return re.compile(
        rf"'(?:[stmd]|re|ve|ll)| ?{letters}| ?[\d{numbers}]+| ?(?:[^\w{SPACE}]|_)+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )


@lru_cache(maxsize=1)
def splitter() -> Callable[[str], list[str]]:
    """A function from a text to the list of its pieces."""
    # Numbers that are no decimal digits (Nl, No) count as letters in ``\w``. They are rare, so
    # only texts that hold one pay for a pattern that tells them apart.
    numbers = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("Nl", "No")]
    joined = "".join(map(re.escape, numbers))
    plain = _pattern(r"[^\W\d_]+", "").findall
    exact = _pattern(rf"(?:[a-zA-Z]+|[^\W\d_{joined}]+)+", joined).findall
    without_numbers = frozenset(numbers).isdisjoint
    return lambda text: (plain if text.isascii() or without_numbers(text) else exact)(text)
