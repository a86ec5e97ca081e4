"""Cut texts into the words of byte-level BPE vocabularies, by character class.

The usual split pattern names letters, digits and white space by their Unicode
classes, and libraries know different versions of Unicode.  So a character's class
is asked of the library whose results count, when the character first occurs, and
the pattern runs over stand-ins of the same classes.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import accumulate

#: The split pattern as the libraries know it: contractions, letters, digits, other characters, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same over stand-ins, which are ASCII.
WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+")


class CharacterClasses(dict):
    """For ``str.translate``: maps a character to a stand-in of its class.

    ``belongs(stand_in, char)`` says whether ``char`` has the class of ``a``, ``1`` or
    ``!``; any other character is white space.
    """

    def __init__(self, belongs: Callable[[str, str], bool]):
        self.belongs = belongs
        # ASCII stands for itself, but Python takes 28 to 31 for white space and Unicode doesn't.
        self.update({c: c for c in range(128)} | {c: "!" for c in range(28, 32)})

    def __missing__(self, code: int) -> str:
        self[code] = next((s for s in "a1!" if self.belongs(s, chr(code))), "\n")
        return self[code]

    def cut(self, text: str) -> list[str]:
        """The words of ``text``."""
        shadow = text.translate(self)
        if shadow == text:
            return WORDS.findall(text)
        ends = list(accumulate(map(len, WORDS.findall(shadow))))  # every character is in a word
        return [text[a:b] for a, b in zip([0, *ends], ends)]
