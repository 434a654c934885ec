"""Search for benchmark items that training texts hold, also in edited form.

All runs of ``SEED_WORDS`` words of the benchmark items are seeds.  Texts that hold a
seed are joined to its items, and Smith-Waterman alignment by words scores the passage
around the seed.  An item of any usual length with a fifth of its words changed still has
three unchanged words in a row, so seeds of three words miss none.  Those may be words
that many items share, so common seeds count as well; items with too few words in the
text for any alignment go before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import checkpoint_dir
from reelrank.sources.tables import read_table

SEED_WORDS = 3
PENALTY = 0.5  # for a changed, missing or extra word; an equal word gives one
#: Share of an item's greatest score that counts as a copy: what is left with a fifth of the words changed.
LEAST_SCORE = 0.7
#: Benchmark words that a task holds at once; a larger benchmark is searched block by block.
BLOCK_WORDS = 2_000_000

_WORD = re.compile(r"\w+")


class BenchmarkIndex:
    """Seeds of some benchmark items and the alignment with a text."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.items = [(item, words) for item, text in items if (words := _WORD.findall((text or "").lower()))]
        self.vocabulary = {w: i + 1 for i, w in enumerate(sorted({w for _, words in self.items for w in words}))}
        self.numbers = [np.array([self.vocabulary[w] for w in words], dtype="int64") for _, words in self.items]
        self.lists = [numbers.tolist() for numbers in self.numbers]
        self.sizes = np.array([len(numbers) for numbers in self.numbers], dtype="int64")
        self.shortest = int(self.sizes.min()) if len(self.sizes) else 0
        seeds = [self.seeds(numbers) for numbers in self.numbers]
        counts = [len(some) for some in seeds]
        every = np.concatenate([np.zeros(0, dtype="int64"), *seeds])
        order = np.argsort(every, kind="stable")
        self.keys, first = np.unique(every[order], return_index=True)
        self.first = np.append(first, len(every))  # where each key's places in the items begin
        self.item_of = np.repeat(np.arange(len(seeds)), counts)[order]
        self.place_of = spans(np.zeros(len(seeds), dtype="int64"), np.array(counts, dtype="int64"))[order]
        self.words = np.concatenate([np.zeros(0, dtype="int64"), *self.numbers])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def seeds(self, numbers: np.ndarray) -> np.ndarray:
        """A number for each run of known words; an item shorter than a seed is padded with zeros."""
        padded = np.pad(numbers, (0, max(0, SEED_WORDS - len(numbers))))
        out = np.zeros(len(padded) - SEED_WORDS + 1, dtype="int64")
        for k in range(SEED_WORDS):
            out = out * (len(self.vocabulary) + 1) + padded[k : len(padded) - SEED_WORDS + 1 + k]
        return out

    def matches(self, text: str | None) -> Iterator[tuple[int | None, float, int, int]]:
        """``(item, score, first word, last word)`` of every item that the text holds a copy of."""
        number = self.vocabulary.get
        words = np.array([number(w, 0) for w in _WORD.findall((text or "").lower())], dtype="int64")
        if not len(words) or not len(self.keys):
            return
        # Only runs of words that the benchmark knows can be seeds; short items end in zeros.
        known = np.pad(words > 0, (0, SEED_WORDS - 1), constant_values=True)
        places = np.flatnonzero(np.all([known[k : k + len(words)] for k in range(SEED_WORDS)], axis=0) if self.shortest >= SEED_WORDS else words > 0)
        seeds = self.seeds(np.pad(words, (0, SEED_WORDS - 1)))[places]
        at = np.minimum(np.searchsorted(self.keys, seeds), len(self.keys) - 1)
        hit = self.keys[at] == seeds
        if not hit.any():
            return
        places, at = places[hit], at[hit]
        places = places[np.argsort(at, kind="stable")]
        keys, times = np.unique(at, return_counts=True)
        counts = self.first[keys + 1] - self.first[keys]
        found, key = spans(self.first[keys], counts), np.repeat(np.arange(len(keys)), counts)
        likely = self.covered(np.unique(self.item_of[found]), words)
        keep = np.isin(self.item_of[found], likely)
        found, key = found[keep], key[keep]
        begins = places[spans((np.cumsum(times) - times)[key], times[key])] - np.repeat(self.place_of[found], times[key])
        items = np.repeat(self.item_of[found], times[key])
        order = np.lexsort((begins, items))
        for item, begins in zip(likely.tolist(), np.split(begins[order], np.searchsorted(items[order], likely[1:]))):
            size = len(self.numbers[item])
            best = (0.0, 0, 0)
            for group in np.split(begins, np.flatnonzero(np.diff(begins) > 2 * size) + 1):
                low = max(0, int(group[0]) - size // 2)
                passage = words[low : int(group[-1]) + 2 * size]
                inside = set(passage.tolist())
                if sum(w in inside for w in self.lists[item]) < LEAST_SCORE * size:
                    continue  # too few of the item's words are here for any alignment
                score, end = align(self.numbers[item], passage)
                best = max(best, (score / size, max(low, low + end - size + 1), low + end))
            if best[0] >= LEAST_SCORE:
                yield self.items[item][0], *best

    def covered(self, items: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Those of the items that have enough of their words anywhere in the text."""
        inside = np.zeros(len(self.vocabulary) + 1, dtype=bool)
        inside[words] = True
        sizes = self.sizes[items]
        there = inside[self.words[spans(self.starts[items], sizes)]]
        return items[np.add.reduceat(there, np.cumsum(sizes) - sizes, dtype="int64") >= LEAST_SCORE * sizes]


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says, one span after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman score of the best local alignment, and the passage word it ends at."""
    slope = PENALTY * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1)
    best, end = 0.0, 0
    for word in item:
        step = np.maximum(row - PENALTY, 0.0)
        np.maximum(step[1:], row[:-1] + np.where(passage == word, 1.0, -PENALTY), out=step[1:])
        row = np.maximum.accumulate(step + slope) - slope  # words left out of the passage
        if (top := float(row.max())) > best:
            best, end = top, int(row.argmax()) - 1
    return best, end


def index_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark as indexes of bounded size, one for a benchmark of up to ``BLOCK_WORDS`` words.

    Each is collected only when it is asked for, so the driver holds one at a time.
    """
    items = benchmark.select("item_id", "text")
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = -(-words // BLOCK_WORDS)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    context = benchmark.sparkSession.sparkContext
    for b in range(blocks):
        yield context.broadcast(BenchmarkIndex(sorted(map(tuple, items.where(block == b).collect()), key=str)))


def benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, first_word, last_word)`` for every benchmark item in every whole text.

    ``score`` is the share of the item's greatest alignment score.  Repeated rows of
    either table give repeated results; null and empty texts and items give none.
    """
    kind = "doc_id bigint, item_id bigint, score double, first_word int, last_word int"
    found = docs.sparkSession.createDataFrame([], kind)

    def search(index):
        def rows(frames):
            for frame in frames:
                found = [(doc, *m) for doc, text in zip(frame["doc_id"].astype(object), frame["text"]) for m in index.value.matches(text)]
                out = pd.DataFrame(found, columns=["doc_id", "item_id", "score", "first_word", "last_word"])
                yield out.astype({"doc_id": "Int64", "item_id": "Int64"})

        return rows

    for index in index_blocks(benchmark):
        found = found.unionByName(docs.select("doc_id", "text").mapInPandas(search(index), kind))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Null and empty texts hold none and stay; repeated rows stay or go together.  A
    benchmark of several blocks takes one pass for each, over what the last one left, so
    that a task loads one index only.
    """
    for number, index in enumerate(index_blocks(benchmark)):
        if number:
            checkpoint_dir(docs.sparkSession)
            docs = docs.checkpoint()
        clean = F.pandas_udf(lambda texts, index=index: pd.Series([next(index.value.matches(t), None) is None for t in texts], dtype=bool), "boolean")
        docs = docs.where(clean("text"))
    return docs


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """The benchmark items in every document."""
    return benchmark_copies(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
