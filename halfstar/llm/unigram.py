"""Unigram encoding and decoding: the most likely segmentation of a text into
vocabulary pieces, found by Viterbi search over a double-array trie.

White space is written with a marker in the vocabulary and each text gets one leading
space; a character that no piece covers falls back to its UTF-8 bytes. The marker
character itself, where a text contains it, is also written as bytes, so decoding gives
back every text exactly.

Each batch is segmented once per distinct word, all words at a time in numpy.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from halfstar.llm.batches import add_columns
from halfstar.llm.vocabulary import BYTE, NORMAL, PIECE_MODEL, USER_DEFINED, Piece, read_model, read_pieces
from halfstar.sources.tables import table_path

_MARK = "▁"
_BOUNDARY = re.compile("(?<=[^ ]) ")
#: How much less likely than the rarest piece an uncovered character is (log).
UNKNOWN_PENALTY = np.float32(10.0)


def rank_log_scores(pieces: list[Piece]) -> list[Piece]:
    """Log probabilities for a vocabulary that is only ranked: by Zipf's law the piece of
    rank r has a probability in proportion to 1 / r."""
    ranked = [i for i, p in enumerate(pieces) if p.kind in (NORMAL, USER_DEFINED)]
    log_total = float(np.log(np.sum(1.0 / np.arange(1, len(ranked) + 1)))) if ranked else 0.0
    scored = list(pieces)
    for rank, i in enumerate(ranked, 1):
        scored[i] = Piece(pieces[i].text, -float(np.log(rank)) - log_total, NORMAL)
    return scored


@dataclass(frozen=True)
class DoubleArray:
    """A trie over bytes: the child of node ``s`` by byte ``c`` is ``base[s] + c``, valid
    where ``check`` names ``s`` as its parent. ``value`` holds a piece id or -1."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, keys: dict[bytes, int]) -> DoubleArray:
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for key, value in keys.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][byte]
            values[node] = value
        size = 2 * len(children) + 1024
        base, check, value = np.zeros(size, np.int32), [-1] * size, np.full(size, -1, np.int32)
        place = {0: 0}
        check[0] = 0
        free = tail = 257  # the first free place, and where the last wide node went
        for node, below in enumerate(children):  # parents come before their children
            at = place.pop(node)
            value[at] = values[node]
            if not below:
                continue
            while check[free] != -1:
                free += 1
            low = min(below)
            # Lone children fill the gaps that wide nodes leave.
            start = free - low if len(below) == 1 else tail
            while any(check[start + byte] != -1 for byte in below):
                start += 1
            if len(below) > 1:
                tail = start
            base[at] = start
            for byte, child in below.items():
                check[start + byte] = at
                place[child] = start + byte
            if start + 512 > len(check) - 256:
                more = len(check)
                check += [-1] * more
                base, value = np.concatenate([base, np.zeros(more, np.int32)]), np.concatenate([value, np.full(more, -1, np.int32)])
        return cls(base, np.array(check, np.int32), value)


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of the runs that begin at ``starts`` and are ``sizes`` long, end to end."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(total)


class UnigramModel:
    """Encoder and decoder for one vocabulary of scored pieces."""

    def __init__(self, pieces: list[Piece]):
        kinds = np.array([p.kind for p in pieces])
        usable = [i for i, p in enumerate(pieces) if p.kind in (NORMAL, USER_DEFINED) and p.text]
        self.trie = DoubleArray.build({pieces[i].text.replace(_MARK, " ").encode(): i for i in usable})
        self.scores = np.array([p.score for p in pieces], np.float32)
        self.unknown_score = self.scores[usable].min() - UNKNOWN_PENALTY
        if (kinds == BYTE).sum() != 256:
            raise ValueError("the vocabulary needs 256 byte pieces for characters it does not cover")
        self.byte_ids = np.zeros(256, np.int32)
        surfaces = []
        for i, piece in enumerate(pieces):
            if piece.kind == BYTE:
                byte = int(piece.text[1:-1], 16)
                self.byte_ids[byte] = i
                surfaces.append(bytes([byte]))
            else:
                surfaces.append(piece.text.replace(_MARK, " ").encode() if i in self._set(usable) else b"")
        self.surface_sizes = np.array([len(s) for s in surfaces], np.int64)
        self.surface_starts = np.cumsum(self.surface_sizes) - self.surface_sizes
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)

    def _set(self, usable: list[int]) -> set[int]:
        if not hasattr(self, "_usable"):
            self._usable = set(usable)
        return self._usable

    def _segment(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best segmentation of UTF-8 bytes: the end of each token and its id, in order.

        An uncovered character gives one token per byte.
        """
        size = len(data)
        if size == 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        char_ends = np.append(chars[1:], size)
        padded = np.append(data, 0)
        base, check, value = self.trie.base, self.trie.check, self.trie.value
        at, node, depth = chars, np.zeros(len(chars), np.int32), 0
        starts, ends, ids = [], [], []
        while len(at):
            child = base[node] + padded[at + depth]
            depth += 1
            going = (check[child] == node) & (base[node] > 0) & (at + depth <= size)
            at, node = at[going], child[going]
            found = value[node] >= 0
            starts.append(at[found])
            ends.append(at[found] + depth)
            ids.append(value[node[found]])
        start, end, piece = np.concatenate(starts), np.concatenate(ends), np.concatenate(ids)
        single = np.zeros(size + 1, bool)
        char_end_at = np.zeros(size, np.int64)
        char_end_at[chars] = char_ends
        single[start[end == char_end_at[start]]] = True
        bare = ~single[chars]
        start = np.concatenate([start, chars[bare]])
        end = np.concatenate([end, char_ends[bare]])
        score = np.concatenate([self.scores[piece], np.full(int(bare.sum()), self.unknown_score, np.float32)])
        piece = np.concatenate([piece, np.full(int(bare.sum()), -1, np.int32)])
        # No piece crosses a cut, so every stretch between two cuts is searched by itself.
        opened = np.bincount(start + 1, minlength=size + 2) - np.bincount(end, minlength=size + 2)
        cuts = np.flatnonzero(np.cumsum(opened)[: size + 1] == 0)
        origin = cuts[np.searchsorted(cuts, start, side="right") - 1]
        order = np.lexsort((start, end, end - origin))
        start, end, piece, score, reach = start[order], end[order], piece[order], score[order], (end - origin)[order]
        best = np.zeros(size + 1, np.float32)
        chosen = np.zeros(size + 1, np.int64)
        is_cut = np.zeros(size + 1, bool)
        is_cut[cuts] = True
        steps = np.flatnonzero(np.diff(reach, prepend=-1))
        for low, high in zip(steps, [*steps[1:], len(reach)]):
            total = best[start[low:high]] + score[low:high]
            groups = np.flatnonzero(np.diff(end[low:high], prepend=-1))
            top = np.maximum.reduceat(total, groups)
            sizes = np.diff(np.append(groups, high - low))
            hits = np.flatnonzero(total == np.repeat(top, sizes))
            first = hits[np.searchsorted(hits, groups)]
            stops = end[low:high][groups]
            chosen[stops] = low + first
            # A cut starts afresh, which keeps the sums of one stretch exact.
            best[stops] = top
            best[stops[is_cut[stops]]] = 0
        keep = np.zeros(size + 1, bool)
        at = cuts[cuts > 0]
        while len(at):
            keep[at] = True
            at = start[chosen[at]]
            at = at[~keep[at] & (at > 0)]
        stops = np.flatnonzero(keep)
        picked = chosen[stops]
        token, begin = piece[picked], start[picked]
        widths = np.where(token < 0, stops - begin, 1)
        where = _ragged(begin, widths)
        token = np.repeat(token, widths)
        raw = token < 0
        token[raw] = self.byte_ids[data[where[raw]]]
        return np.repeat(stops, widths), token

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and the number of tokens of each."""
        words: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                split = _BOUNDARY.split(text) if text[0] == " " or "  " in text else text.split(" ")
                words += split
                counts[i] = len(split)
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        # A byte that no text holds keeps the spaces of neighbouring words apart.
        empty, lead = (pa.scalar(x, pa.large_binary()) for x in (b"", b"\xff "))
        distinct = pc.binary_join_element_wise(empty, coded.dictionary.cast(pa.large_binary()), lead)
        _, offsets, data = distinct.buffers()
        edges = np.frombuffer(offsets, np.int64)[distinct.offset : distinct.offset + len(distinct) + 1]
        data = np.frombuffer(data, np.uint8)[: edges[-1]] if data is not None else np.zeros(0, np.uint8)
        stops, ids = self._segment(data)
        upto = np.searchsorted(stops, edges, side="right")
        starts, sizes = upto[:-1] + 1, np.diff(upto) - 1
        at = coded.indices.to_numpy()
        word_sizes = sizes[at]
        tokens = ids[_ragged(starts[at], word_sizes)]
        until = np.concatenate([[0], np.cumsum(word_sizes)])
        text_ends = np.cumsum(counts)
        return tokens, until[text_ends] - until[text_ends - counts]

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts that token ids stand for; control and unknown ids stand for nothing."""
        widths = self.surface_sizes[ids]
        data = self.surface_bytes[_ragged(self.surface_starts[ids], widths)].tobytes()
        until = np.concatenate([[0], np.cumsum(widths)])
        ends = np.cumsum(sizes)
        texts = []
        for start, end in zip(until[ends - sizes].tolist(), until[ends].tolist()):
            text = data[start:end].decode("utf-8", "replace")
            texts.append(text[1:] if text[:1] == " " else text)
        return texts


def encode_documents(docs: DataFrame, pieces: list[Piece], text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array), ``n_tokens`` and ``round_trip``: whether decoding
    the ids gives the text back.

    Every row is encoded whole and in place, without a shuffle; a null or empty text has
    no tokens. Input columns with the new names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(UnigramModel(pieces))

    def make():
        unigram = model.value

        def compute(texts: list[str]) -> list:
            ids, sizes = unigram.encode(texts)
            same = [a == b for a, b in zip(unigram.decode(ids, sizes), texts)]
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            arrays = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
            return [arrays, pa.array(sizes.astype(np.int32)), pa.array(same)]

        return compute

    fields = [
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        T.StructField("n_tokens", T.IntegerType()),
        T.StructField("round_trip", T.BooleanType()),
    ]
    return add_columns(docs, text_col, fields, make, slice_bytes=1 << 18)


def default_pieces() -> list[Piece]:
    """The 32,000-piece vocabulary in the folder TOKENIZER_DIR, scored by rank."""
    return rank_log_scores(read_pieces(read_model(PIECE_MODEL)))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids, checked by decoding them again."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return encode_documents(docs, default_pieces()).drop("text")
