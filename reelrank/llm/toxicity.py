"""Toxicity scores of whole texts.

Every word gives two inputs: how much more often the word itself, and its most telling
run of five characters, occur in toxic than in other labelled documents, counted over
all that may be learned from.  A
bidirectional gated recurrent network with attention pooling scores overlapping
windows of words; a document is as toxic as its worst window.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.recurrent import Adam, Parameters, gradients, new_parameters, predict
from reelrank.llm.words import WordCodes, slices
from reelrank.plans.output import write_and_read
from reelrank.sources.tables import read_table

WINDOW, STRIDE = 64, 32
CHARACTERS = 5
THRESHOLD = 0.3
#: Labelled documents that the network learns from: at most so many of either class.
TOXIC_SAMPLE, OTHER_SAMPLE = 800, 1600
#: Different words and runs that a task counts before it passes the counts on.
MOST_COUNTED = 1_000_000
PRIOR_DOCUMENTS = 10.0
STEPS = 4  # levels of evidence per natural logarithm, so that equal windows are frequent
MOST = 16

_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def character_runs(word: str) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + CHARACTERS] for i in range(max(1, len(marked) - CHARACTERS + 1))]


def count_words(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(run, key, other, toxic)``: in how many documents of either class a word or a run of characters occurs.

    The empty word stands for the documents themselves.
    """
    WordCodes.forget()
    runs_of = lru_cache(maxsize=200_000)(character_runs)
    found = {(run, label): Counter() for run in (False, True) for label in (0, 1)}

    def counted():
        for (run, label), counts in found.items():
            if not counts:
                continue  # Spark can't convert a text column without rows
            numbers = np.fromiter(counts.values(), "i8", len(counts))
            yield pd.DataFrame({"run": run, "key": list(counts), "other": numbers * (1 - label), "toxic": numbers * label})
            counts.clear()

    for frame in frames:
        for text, label in zip(frame["text"], frame["toxic"].tolist()):
            different = set(words_of(text))
            found[False, label].update(different)
            found[False, label][""] += 1
            found[True, label].update(set().union(*map(runs_of, different)))
            if sum(map(len, found.values())) > MOST_COUNTED:
                yield from counted()
    yield from counted()


class Evidence:
    """How surely words and runs of characters speak for toxicity, by the documents that they occur in."""

    def __init__(self, documents: tuple[int, int]):
        self.documents = documents
        self.words: dict[str, tuple[int, int]] = {}
        self.runs: dict[str, tuple[int, int]] = {}
        self._level = lru_cache(maxsize=None)(self._step)  # counts repeat far more than words

    def matters(self, other: int, toxic: int) -> bool:
        """Whether so many other and toxic documents are evidence, be it only once a harmless one is left out."""
        return self._level(other, toxic, None) > 0 or (other > 0 and self._level(other, toxic, 0) > 0)

    def level(self, counts: dict[str, tuple[int, int]], key: str, without: int | None) -> int:
        """How surely the key is more frequent in toxic documents; ``without`` leaves one document of that class out."""
        return self._level(*counts[key], without) if key in counts else 0

    def _step(self, other: int, toxic: int, without: int | None) -> int:
        """The log ratio of both shrunken rates, less one and a half standard errors, in whole steps."""
        seen, documents = np.array([other, toxic], dtype=float), np.array(self.documents, dtype=float)
        if without is not None:
            seen[without] -= 1
            documents[without] -= 1
        prior = PRIOR_DOCUMENTS * documents / documents.sum()
        if not prior.all():
            return 0
        rate = np.log((seen + prior) / documents)
        return min(MOST, max(0, round(STEPS * float(rate[1] - rate[0] - 1.5 * np.sqrt((1 / (seen + prior)).sum())))))

    def pair(self, word: str, without: int | None = None) -> int:
        """Both levels in one number."""
        return self.level(self.words, word, without) * (MOST + 1) + max(self.level(self.runs, r, without) for r in character_runs(word))

    def telling(self) -> tuple[dict[str, int], dict[str, int]]:
        """The words and runs that speak for toxicity; all others have level zero."""
        return tuple({k: n for k in counts if (n := self.level(counts, k, None))} for counts in (self.words, self.runs))


def windows(levels: np.ndarray) -> np.ndarray:
    """Overlapping windows over a whole text; the last one is filled up with words without evidence."""
    count = max(1, -(-(len(levels) - WINDOW) // STRIDE) + 1)
    padded = np.zeros((count - 1) * STRIDE + WINDOW, dtype="i2")
    padded[: len(levels)] = levels
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def inputs(levels: np.ndarray) -> np.ndarray:
    return np.stack(np.divmod(levels, MOST + 1), axis=-1).astype("f4") / STEPS


class ToxicityModel:
    """The network and its inputs.

    It learns from both classes as if they were equally frequent.  Where that leaves texts
    without any evidence above the share of toxic labels, all odds are lowered until such
    texts score no more than that, and never more than half the threshold.
    """

    def __init__(self, network: Parameters, words: dict[str, int], runs: dict[str, int], toxic_share: float):
        self.network, self.words, self.runs = network, words, runs
        self.table: WordCodes | None = None
        odds = lambda chance: chance / (1 - chance)
        calm = float(predict(network, inputs(np.zeros((1, WINDOW), dtype="i2")))[0])
        self.lowered = min(1.0, odds(min(toxic_share, THRESHOLD / 2)) / odds(calm))

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """The score of each window."""
        chance = predict(self.network, inputs(rows)).astype("f8")
        return chance * self.lowered / (chance * self.lowered + 1 - chance)

    def _levels(self, words: list[str]) -> list[int]:
        runs = self.runs.get
        return [self.words.get(w, 0) * (MOST + 1) + max([runs(r, 0) for r in character_runs(w)]) for w in words]

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """The score of the worst window of each whole text."""
        self.table = self.table or WordCodes(self._levels)
        texts = [t or "" for t in texts]
        calm = float(self.chances(np.zeros((1, WINDOW), dtype="i2"))[0])
        out = np.full(len(texts), calm)
        for a, b in slices(texts):
            split = [words_of(t) for t in texts[a:b]]
            code = self.table.load(split).__getitem__
            parts = [windows(np.fromiter(map(code, words), "i2", len(words))) for words in split]
            owner, rows = np.repeat(np.arange(a, b), [len(p) for p in parts]), np.concatenate(parts)
            # Windows without any evidence are all alike and share one score.
            busy = rows.any(axis=1)
            uneasy = owner[busy]
            still = np.bincount(owner[~busy] - a, minlength=b - a) > 0
            out[a:b][~still] = 0.0
            if len(uneasy):
                np.maximum.at(out, uneasy, self.chances(rows[busy]))
        return out


def train(texts: list[str], toxic: np.ndarray, evidence: Evidence, rounds: int = 3, steps: int = 30) -> ToxicityModel:
    """Learn from labelled texts of both classes.

    A document's own words never count as evidence about itself.  A label holds for the
    whole text, so each round learns from the window that looks worst so far.
    """
    split = [words_of(t) for t in texts]
    parts = []
    for words, label in zip(split, toxic.tolist()):
        known = {w: evidence.pair(w, label) for w in set(words)}
        parts.append(windows(np.array([known[w] for w in words], dtype="i2")))
    owner, rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts]), np.concatenate(parts)
    different, same = np.unique(rows, axis=0, return_inverse=True)
    network = new_parameters(2, 6)
    adam = Adam(network)
    worst = inputs(different).sum(axis=(1, 2))
    importance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    for _ in range(rounds):
        order = np.lexsort((-worst[same], owner))
        chosen = same[order[np.unique(owner[order], return_index=True)[1]]]
        # Equal windows with equal labels are one example that weighs more.
        examples, times = np.unique(2 * chosen + toxic, return_inverse=True)
        x, y, weight = inputs(different[examples // 2]), examples % 2, np.bincount(times, importance)
        for _ in range(steps):
            adam.update(gradients(network, x, y, weight))
        worst = predict(network, inputs(different))
    return ToxicityModel(network, *evidence.telling(), evidence.documents[1] / sum(evidence.documents))


def is_held_out() -> Column:
    """Every fourth document by the checksum of its id is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def find_evidence(labelled: DataFrame) -> Evidence:
    """Count words and runs over all rows of ``(doc_id, text, toxic)``; only those that matter are collected."""
    parts = labelled.select(F.coalesce("text", F.lit("")).alias("text"), "toxic").mapInPandas(count_words, "run boolean, key string, other bigint, toxic bigint")
    counts = write_and_read(parts.groupBy("run", "key").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")), "toxic-words")
    documents = counts.where("NOT run AND key = ''").first()
    evidence = Evidence((documents.other, documents.toxic) if documents else (0, 0))
    size = evidence.documents

    def telling(frames):
        known = Evidence(size)
        for frame in frames:
            yield frame[[known.matters(*pair) for pair in zip(frame["other"].tolist(), frame["toxic"].tolist())]]

    for row in counts.where("toxic > 0 AND key <> ''").mapInPandas(telling, counts.schema).collect():
        (evidence.runs if row.run else evidence.words)[row.key] = (row.other, row.toxic)
    return evidence


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on labelled documents outside the held-out fold: the network on a bounded sample, its inputs on all.

    Labels without an id or a verdict are ignored; of contradicting ones the toxic wins.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~is_held_out()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    some = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for label, n in ((1, TOXIC_SAMPLE), (0, OTHER_SAMPLE))]
    sample = F.broadcast(some[0].unionByName(some[1]))  # bounded by the two limits
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "text", "toxic").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda r: r.doc_id)
    if len({r.toxic for r in rows}) < 2:
        return None
    labelled = docs.select("doc_id", "text").where(~is_held_out()).join(usable, "doc_id").dropDuplicates(["doc_id"])
    return train([r.text or "" for r in rows], np.array([r.toxic for r in rows], dtype="int64"), find_evidence(labelled))


def toxicity_score(spark: SparkSession, model: ToxicityModel | None) -> Column:
    """The score of column ``text``; zero where there was nothing to learn from."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)
    return F.pandas_udf(lambda texts: pd.Series(shared.value.scores(texts)), "double")("text")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every row; null and empty texts count as harmless words."""
    score = toxicity_score(docs.sparkSession, fit_toxicity(docs, labels))
    scored = docs.select("doc_id", "text").select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents below the threshold, with all their columns."""
    return docs.where(toxicity_score(docs.sparkSession, fit_toxicity(docs, labels)) < THRESHOLD)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document."""
    return score_toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
