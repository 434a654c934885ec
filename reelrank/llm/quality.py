"""Document quality from the text and from what is known of its site.

A logistic classifier weighs simple traits of the text.  Sites are judged by the mean of
their documents' chances, shrunk by empirical Bayes: a path towards its host and a host
towards the whole collection, the more so the fewer documents there are and the less
such groups differ.  Both kinds of evidence add up as log odds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans.output import write_and_read
from reelrank.sources.tables import read_table

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 20_000
FLOOR = 1e-6


def traits() -> list[Column]:
    """Shares of a text's characters and words that tell prose from junk."""
    text = F.coalesce("text", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    share = lambda kept: F.length(kept) / size
    words = F.split(text, r"\s+")
    n = F.size(words).cast("double")
    return [
        share(F.regexp_replace(text, r"[\p{L}\p{N}\s.,;:'\"()?-]+", "")),
        share(F.regexp_replace(text, r"[^\p{Lu}]+", "")),
        share(F.regexp_replace(text, r"[^0-9]+", "")),
        share(F.regexp_replace(text, r"[^\n]+", "")),
        F.size(F.array_distinct(words)) / n / F.greatest(F.lit(0.05), 1 - F.log(n) / 20),
        size / n / 20,
        F.log1p(size) / 10,
    ]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of all traits and a constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), ridge * x.var(axis=0) + 1e-9  # the same for traits of any scale
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (chance - y) / len(y) + penalty * w
        curve = (x * (chance * (1 - chance))[:, None]).T @ x / len(y) + np.diag(penalty)
        w -= np.linalg.solve(curve, slope)
    return w


def text_evidence(docs: DataFrame, labels: DataFrame) -> Column:
    """Chance that the text alone is good, from a bounded sample of labelled documents; one half without labels."""
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("good"))
    sample = F.broadcast(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("good", *[t.alias(f"t{i}") for i, t in enumerate(traits())]).collect()
    if len({r.good for r in rows}) < 2:
        return F.lit(0.5)
    data = np.array(rows, dtype="f8")
    weights = fit_logistic(data[:, 1:], data[:, 0]).tolist()
    return 1 / (1 + F.exp(-sum((w * t for w, t in zip(weights, traits())), F.lit(weights[-1]))))


def log_odds(chance: Column) -> Column:
    bounded = F.greatest(F.lit(FLOOR), F.least(F.lit(1 - FLOOR), chance))
    return F.log(bounded / (1 - bounded))


def prior_documents(groups: DataFrame, centre: Column) -> float:
    """How many documents the prior of a group weighs, from how much group means differ beyond chance."""
    spread = (F.col("total") / F.col("n") - centre) ** 2 - centre * (1 - centre) / F.col("n")
    row = groups.agg((F.sum(F.col("n") * spread) / F.sum("n")).alias("between"), F.avg(centre * (1 - centre)).alias("within")).first()
    if not row.within:
        return 1.0
    return float(min(1e4, max(1.0, row.within / max(row.between or 0.0, 1e-6) - 1)))


def site_quality(docs: DataFrame, chance: Column, host: Column, path: Column) -> DataFrame:
    """``(doc_id, text_chance, host_chance, path_chance, score, keep)`` for every row.

    A document does not vouch for its own site: its part is taken out of the sums of its
    path and its host, so one that is alone on its host is judged by the text only.
    Null hosts and paths are groups of their own.  Rows with ``score`` of one half or more
    are worth keeping.
    """
    rows = write_and_read(docs.select("doc_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"), chance.alias("p")), "text-chances")
    paths = rows.groupBy("host", "path").agg(F.sum("p").alias("total"), F.count(F.lit(1)).alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    whole = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    centre = F.lit(0.5 if whole is None else whole)
    weight = prior_documents(hosts, centre)
    shrunk = lambda total, n, prior, towards: (total + prior * towards) / (n + prior)
    hosts = hosts.select("host", F.col("total").alias("host_total"), F.col("n").alias("host_n"))
    paths = paths.join(hosts, "host")
    own_weight = prior_documents(paths, shrunk(F.col("host_total"), F.col("host_n"), weight, centre))
    joined = rows.join(paths, ["host", "path"]).withColumn("host_chance", shrunk(F.col("host_total") - F.col("p"), F.col("host_n") - 1, weight, centre))
    joined = joined.withColumn("path_chance", shrunk(F.col("total") - F.col("p"), F.col("n") - 1, own_weight, F.col("host_chance")))
    odds = log_odds(F.col("p")) - log_odds(centre) + log_odds(F.col("path_chance"))
    scored = joined.withColumn("score", 1 / (1 + F.exp(-odds)))
    return scored.select("doc_id", F.col("p").alias("text_chance"), "host_chance", "path_chance", "score", (F.col("score") >= 0.5).alias("keep"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document; its source is the host and its language section the path."""
    docs = read_table(spark, base, "documents")
    return site_quality(docs, text_evidence(docs, read_table(spark, base, "labels")), F.col("source"), F.col("lang"))
