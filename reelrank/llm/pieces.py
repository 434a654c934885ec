"""SentencePiece encoding and decoding with a unigram model.

The best segmentation of a text maximises the summed log scores of its pieces
(Viterbi).  Candidate pieces at each place come from a double-array trie: a child
of node ``s`` for byte ``b`` is ``base[s] + b``, and exists if ``check`` there
names ``s``.  Characters that no piece covers become byte pieces.  Spaces belong to
the piece that they start, and one space is put before the text.
"""

from __future__ import annotations

import math
import os
import struct
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.token_files import int_lists
from reelrank.llm.words import WordCodes, slices, split_words
from reelrank.sources.tables import read_table

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0  # log score of an uncovered character, below the worst piece


def read_pieces(model_file: str) -> tuple[dict[str, tuple[int, float]], list[int]]:
    """Pieces with id and log score, and the ids of the 256 byte pieces.

    Spaces stand for the model's space marks.  A model that was learned by merging
    holds ranks instead of log scores; those turn into log frequencies by Zipf's
    law, so that frequent pieces still win.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_ids = [i for i in ids if model.is_byte(i)]
    usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in usual}
    if all(s == int(s) for s in scores.values()):
        total = math.log(sum(1 / (1 - s) for s in scores.values()))
        scores = {i: -math.log(1 - s) - total for i, s in scores.items()}
    return {model.id_to_piece(i).replace(SPACE_MARK, " "): (i, s) for i, s in scores.items()}, byte_ids


def double_array(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``key`` (index of the key that ends at a node, else -1) of a trie over ``keys``."""
    children: list[dict[int, int]] = [{}]
    ends = {}
    for k, key in enumerate(keys):
        node = 0
        for byte in key:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        ends[node] = k
    size = len(children) + 512 + 256 * sum(len(below) > 1 for below in children)
    base, check, found = np.zeros(size, "int32"), np.full(size, -1, "int32"), np.full(size, -1, "int32")
    check[0] = 0
    free = top = 1
    places = {0: 0}
    for node, below in enumerate(children):  # parents come before their children
        place = places.pop(node)
        found[place] = ends.get(node, -1)
        if not below:
            continue
        codes = np.array(list(below))
        if len(codes) == 1:  # single children fill the gaps
            while check[free] >= 0 or free <= codes[0]:
                free += 1
            at = free - int(codes[0])
        else:
            at = max(1, top - int(codes.max()))
            while (check[at + codes] >= 0).any():
                at += 1
        base[place] = at
        check[at + codes] = place
        top = max(top, at + int(codes.max()) + 1)
        places.update((child, at + byte) for byte, child in below.items())
    base, check, found = base[: top + 256], check[: top + 256], found[: top + 256]
    return base, check, found


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}i", *ids)


class PieceModel:
    """Encodes and decodes texts; the arrays travel to the executors, the word table stays there."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.arrays = double_array([p.encode() for p in pieces])
        self._ready = False

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "byte_ids": self.byte_ids, "arrays": self.arrays, "_ready": False}

    def _prepare(self) -> None:
        self.base, self.check, self.found = (a.tolist() for a in self.arrays)
        self.ids = [i for i, _ in self.pieces.values()]
        self.scores = [s for _, s in self.pieces.values()]
        self.unknown = min(self.scores, default=0.0) - UNKNOWN_PENALTY
        self.bytes_of = {i: p.encode() for p, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.words = WordCodes(lambda words: [pack_ids(self.segment((" " + w).encode())) for w in words])
        self._ready = True

    def segment(self, text: bytes) -> list[int]:
        """Ids of the best segmentation of ``text``; of equal ones, that with the longer last piece."""
        base, check, found, scores = self.base, self.check, self.found, self.scores
        n, size = len(text), len(check)
        best, start, last = [0.0] + [-math.inf] * n, [0] * (n + 1), [-1] * (n + 1)
        for i in range(n):
            so_far = best[i]
            if so_far == -math.inf:
                continue  # inside a character
            lead = text[i]
            one = i + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            node, covered = 0, False
            for j in range(i, n):
                child = base[node] + text[j]
                if child >= size or check[child] != node:
                    break
                node = child
                key = found[node]
                if key >= 0:
                    covered |= j + 1 == one
                    if (score := so_far + scores[key]) > best[j + 1]:
                        best[j + 1], start[j + 1], last[j + 1] = score, i, key
            if not covered and (score := so_far + self.unknown) > best[one]:
                best[one], start[one], last[one] = score, i, -1
        out, end = [], n
        while end:
            i, key = start[end], last[end]
            out += [self.ids[key]] if key >= 0 else [self.byte_ids[b] for b in reversed(text[i:end])]
            end = i
        return out[::-1]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if not self._ready:
            self._prepare()
        split = []
        for text in texts:
            first, *rest = split_words(" " + text) if text else [""]
            split.append([first[1:], *rest] if first else rest)
        table = self.words.load(split)
        return [b"".join(map(table.__getitem__, words)) for words in split]

    def decode(self, codes: list[bytes]) -> list[str]:
        """The texts again: pieces and byte pieces joined, without the space put before the text."""
        if not self._ready:
            self._prepare()
        of = self.bytes_of.__getitem__
        return [b"".join(map(of, np.frombuffer(c, dtype="<i4").tolist())).decode()[1:] for c in codes]


@lru_cache(maxsize=2)
def load_model(model_file: str) -> PieceModel:
    return PieceModel(*read_pieces(model_file))


def _encode_rows(batches, model):
    model = model.value
    low, high = min(model.byte_ids), max(model.byte_ids)
    for batch in batches:
        ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
        for a, b in slices(texts):
            codes = model.encode(texts[a:b])
            lists = int_lists(codes)
            is_byte = np.concatenate([[0], np.cumsum((lists.values.to_numpy() >= low) & (lists.values.to_numpy() <= high))])
            ends = lists.offsets.to_numpy()
            restored = [x == y for x, y in zip(model.decode(codes), texts[a:b])]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(a, b - a), lists, pa.array(np.diff(ends)), pa.array(np.diff(is_byte[ends]).astype("int32")), pa.array(restored)],
                ["doc_id", "ids", "n_pieces", "n_byte_pieces", "restored"],
            )


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every whole text, decoded again to prove them.

    Returns one row per input row: ``doc_id``, ``ids``, ``n_pieces``,
    ``n_byte_pieces`` (from characters without a piece) and ``restored`` (decoding
    gives the text again, always so).  A null or empty text has no ids.  Other columns
    are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_model(model_file))
    schema = "doc_id bigint, ids array<int>, n_pieces int, n_byte_pieces int, restored boolean"
    return docs.select("doc_id", "text").mapInArrow(partial(_encode_rows, model=model), schema)


def encoded_documents(spark: SparkSession, base: str, model_file: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, base, "documents"), model_file)
