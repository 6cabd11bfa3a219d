"""Token ids of texts, with each word encoded once per process.

The tokenizers used here never merge across a space that follows another character, so a
text's ids are those of its words in order. Texts repeat words far more often than they
bring new ones, so most of a text is looked up instead of encoded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable

_BOUNDARY = re.compile(r"(?<=\S) ")
_AFTER_SPACE = re.compile(r"\s ")
#: Words a process remembers before it starts afresh, which bounds its memory.
MOST_WORDS = 400_000


def words_of(text: str) -> list[str]:
    """The text cut at every space that follows a character other than white space. The
    space itself goes, so the text is the words joined by single spaces."""
    if text[:1] == " " or _AFTER_SPACE.search(text):
        return _BOUNDARY.split(text)
    return text.split(" ")


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, encode: Callable[[str], Iterable[int]], most: int = MOST_WORDS):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[word] = array("I", self.encode(word)).tobytes()
        return ids

    def join(self, words: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, words))


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def library_tokenizer(model: bytes):
    """A tokenizer of the ``tokenizers`` library that starts no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    return tokenizers.Tokenizer.from_buffer(model)
