"""Texts as parts that tokenizers encode independently, so that each distinct part is worked on once."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Generic, TypeVar

#: Parts that a Python worker remembers, and the longest that it remembers.
MAX_REMEMBERED, MAX_LENGTH = 600_000, 64

_AFTER_WORD = re.compile(r"(?<=\S) ")
_AFTER_SPACE = re.compile(r"\s ")

T = TypeVar("T")


def parts_of(text: str) -> list[str]:
    """``text`` cut at each space that follows something other than white space; that space is left out.

    Byte-level and word-piece tokenizers always begin a token at such a space.
    """
    return _AFTER_WORD.split(text) if text[:1] == " " or _AFTER_SPACE.search(text) else text.split(" ")


class Remembered(dict, Generic[T]):
    """What ``find`` returns for a part, remembered for short parts that were met lately.

    Most distinct words of a large corpus never return. So once half the room is used, only
    those of the earlier half that are met again are kept.
    """

    def __init__(self, find: Callable[[str], T]):
        super().__init__()
        self.find = find
        self.older: dict[str, T] = {}

    def __missing__(self, part: str) -> T:
        found = self.older.get(part)
        if found is None:
            found = self.find(part)
        if len(part) <= MAX_LENGTH:
            if len(self) >= MAX_REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[part] = found
        return found
