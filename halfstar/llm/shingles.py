"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from halfstar.llm.word_hashes import hash_words, mix, powers

#: Words in a shingle.
SHINGLE_WORDS = 5

_BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def same_words_keys(words: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Two numbers for each text that are equal for texts with the same words in order."""
    first = np.searchsorted(text, np.arange(n_texts))
    place = np.arange(len(words)) - first[text]
    keys = np.zeros((n_texts, 2), np.uint64)
    filled = np.flatnonzero(np.bincount(text, minlength=n_texts))
    if len(filled):
        for i, base in enumerate(_BASES):
            factor = powers(base, int(place.max()) + 1)[place]
            keys[filled, i] = np.add.reduceat(mix(words + np.uint64(i + 1)) * factor, first[filled])
    return keys.view(np.int64)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts: the text's number, the shingle's hash and how
    often it occurs there, in order of text and hash; and the texts' ``same_words_keys``.
    A text with fewer words than a shingle has one shingle, made of what there is."""
    words, _, owner = hash_words(texts)
    sizes = np.bincount(owner, minlength=len(texts))
    starts = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - SHINGLE_WORDS + 1, 1)
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(len(text))
    padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
    end = (starts + sizes)[text]
    shingle = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingle = shingle * np.uint64(_BASES[0]) + np.where(at + k < end, padded[at + k], np.uint64(0))
    shingle = mix(shingle)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    first = np.flatnonzero(new)
    keys = same_words_keys(words, owner, len(texts))
    return text[first], shingle[first], np.diff(np.append(first, len(text))), keys
