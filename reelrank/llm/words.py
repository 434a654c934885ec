"""Splitting texts at spaces and coding each different word once.

Sub-word tokenizers never join characters across the start of a word, so a text's
ids are its words' ids in a row.  Words repeat, so a table of coded words in each
Python worker saves most of the work.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

_SPACE_RUN = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<=\S)(?= )")


def split_words(text: str) -> list[str]:
    """Cut ``text`` before each space that follows a visible character.

    The first part is as in the text; every other part leaves out the one space
    that it starts with.
    """
    if _SPACE_RUN.search(text):
        first, *rest = _WORD_START.split(text)
        return [first, *(part[1:] for part in rest)]
    return text.split(" ")


def slices(texts: list[str], characters: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts that hold about so many characters, to bound memory."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


class WordCodes:
    """Codes of words, computed together for all new words of a slice.

    Once the table has ``limit`` entries, further words stay for one slice only.  That
    costs time but never changes a result.  A process keeps one table at a time: Python
    workers outlive a job, and the tables of earlier jobs would fill their memory.
    """

    in_use: WordCodes | None = None

    def __init__(self, code_new: Callable[[list[str]], list], limit: int = 1_200_000):
        self.code_new = code_new
        self.limit = limit
        self.table: dict[str, object] = {}
        self.passing: list[str] = []

    @staticmethod
    def forget() -> None:
        """Free the table that an earlier job left in this process."""
        if WordCodes.in_use:
            WordCodes.in_use.table, WordCodes.in_use.passing = {}, []
            WordCodes.in_use = None

    def load(self, texts: Iterable[list[str]]) -> dict[str, object]:
        """The table, once it covers every word of ``texts``."""
        if WordCodes.in_use is not self:
            WordCodes.forget()
            WordCodes.in_use = self
        for word in self.passing:
            del self.table[word]
        words = set().union(*texts)
        new = list(words.difference(self.table))
        self.passing = new if len(self.table) >= self.limit else []
        if new:
            self.table.update(zip(new, self.code_new(new)))
        return self.table
