"""Token ids in ORC files that many readers can share.

Texts are range-partitioned by document id and encoded in that order, so each task
writes one sorted file.  ORC stores the ids with integer run-length encoding in
stripes that are read in parallel; its row index and a Bloom filter on ``doc_id``
let a lookup skip the stripes and row groups that cannot hold the document.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.llm.words import WordCodes, slices, split_words
from reelrank.plans.output import new_output_path
from reelrank.sources.tables import read_table

END_OF_DOCUMENT = 2
#: Marks that often end a word; byte-level tokenizers never join them with the letter before.
ENDINGS = frozenset(",.;:!?)")
FILE_SCHEMA = "doc_id bigint, file_offset bigint, n_ids bigint, ids array<int>"


class TextEncoder:
    """Ids of whole texts from a byte-level BPE tokenizer, as little-endian bytes."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.starts_word[[i for piece, i in vocabulary.items() if piece.startswith("Ġ")]] = True
        self.words = WordCodes(self._code_new)
        letter = len(self._encode(["a"])[0])
        apart = self.tokenizer.pre_tokenizer is not None and all(len(self.tokenizer.pre_tokenizer.pre_tokenize_str(f" a{c}")) == 2 for c in ENDINGS)
        self.endings = {c: self._encode([f"a{c}"])[0][letter:].tobytes() for c in ENDINGS} if apart else {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<i4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _code_new(self, words: list[str]) -> list[bytes]:
        """Code words without the mark that ends them, as most are known or needed in that form too."""
        endings, known = self.endings, self.words.table
        bare = [w[:-1] if w[-1:] in endings and w[-2:-1].isalpha() else w for w in words]
        new = [w for w in set(bare) if w not in known]
        codes = dict(zip(new, self._code_whole(new)))
        return [(codes[b] if b in codes else known[b]) + (endings[w[-1]] if len(b) < len(w) else b"") for b, w in zip(bare, words)]

    def _code_whole(self, words: list[str]) -> list[bytes]:
        """Encode many words as one text: only a word's first token starts with a space."""
        plain = [w for w in words if w and " " not in w and not w[-1].isspace()]
        codes: dict[str, bytes] = {}
        for i in range(0, len(plain), 256):
            group = plain[i : i + 256]
            ids = self._encode([" " + " ".join(group)])[0]
            cuts = (4 * np.flatnonzero(self.starts_word[ids])).tolist()
            if len(cuts) == len(group):
                code = ids.tobytes()
                codes.update(zip(group, [code[a:b] for a, b in zip(cuts, [*cuts[1:], len(code)])]))
        if rest := [w for w in words if w not in codes]:
            codes.update(zip(rest, (ids.tobytes() for ids in self._encode([" " + w for w in rest]))))
        return list(map(codes.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [split_words(t) for t in texts]
        firsts = self._encode([words[0] for words in split])
        rest = [words[1:] for words in split]
        table = self.words.load(rest)
        return [first.tobytes() + b"".join(map(table.__getitem__, words)) for first, words in zip(firsts, rest)]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def int_lists(codes: list[bytes]) -> pa.ListArray:
    """One list of 32-bit integers per code, without a Python object per integer."""
    ends = np.cumsum([0, *(len(c) // 4 for c in codes)], dtype="int32")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(codes), dtype="<i4")))


def _encode_rows(batches, definition: str, end_id: int):
    encoder, end, offset = _encoder(definition.value), np.array([end_id], dtype="<i4").tobytes(), 0
    for batch in batches:
        ids, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
        for a, b in slices(texts):
            codes = [code + end for code in encoder.encode(texts[a:b])]
            lengths = np.array([len(c) // 4 for c in codes], dtype="int64")
            offsets = offset + np.cumsum(lengths) - lengths
            offset += int(lengths.sum())
            yield pa.RecordBatch.from_arrays([ids.slice(a, b - a), pa.array(offsets), pa.array(lengths), int_lists(codes)], ["doc_id", "file_offset", "n_ids", "ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Write the ids of every text, plus ``end_id``, to ORC files under ``path``.

    Rows are in ascending ``doc_id`` order over the files in name order, null ids
    first, equal ids by text.  ``file_offset`` counts the ids before the document in
    its file.  A null text counts as empty.  Columns besides ``doc_id`` and ``text``
    are not stored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    order = ["doc_id", "text"]
    (
        docs.select("doc_id", "text")
        .repartitionByRange(F.col("doc_id"))
        .sortWithinPartitions(*order)
        .mapInArrow(partial(_encode_rows, definition=definition, end_id=end_id), FILE_SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", 1000)
        .option("orc.stripe.size", 64 * 1024 * 1024)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every stored document; ``start`` counts the ids of all documents before it."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path).withColumn("file", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("long"))
    sizes = rows.groupBy("file").agg(F.max(F.col("file_offset") + F.col("n_ids")).alias("n"))
    # One row per file, so the window and the broadcast stay small.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(sizes.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start")))
    return rows.join(starts, "file").select("doc_id", (F.col("file_start") + F.col("file_offset")).alias("start"), "ids")


def _digest_rows(batches):
    for batch in batches:
        ids = batch.column(2)
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        codes = [values[a:b].astype("<u4", copy=False).tobytes() for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype("int64")), pa.array([zlib.crc32(c) for c in codes], type=pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_file_digest(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``documents``, read them back and report each document's place and checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_output_path(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), path, tokenizer_file)
    return read_token_files(spark, path).mapInArrow(_digest_rows, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
