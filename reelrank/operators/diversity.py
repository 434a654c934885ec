"""Recommendations that trade score against how much the films' genres overlap.

Films are picked one after the other, each time the one with the greatest score less a
penalty for its likeness to what is picked already.  No film can lose more than the whole
penalty, so only films that score within that distance of the k-th best can ever be
picked, and of films with the same genres only the k best.  Each task keeps just those, so
the result is exact and no more than they leave a task.
"""

from __future__ import annotations

import sys
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators import blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Genres in one number; a float holds all whole numbers of so many bits.
GENRES_PER_NUMBER = 24

#: Members whose picks leave a task together.
MEMBERS_PER_FRAME = 1000

_PICKED = "member_id bigint, rank int, film_id bigint, score double, overlap double"


def genre_numbers(flags: Column, numbers: int) -> Column:
    """The positions that hold 1, as the bits of so many numbers."""
    bit = lambda j, i: F.when(F.get(flags, j * GENRES_PER_NUMBER + i) == 1, F.pow(F.lit(2.0), i)).otherwise(0.0)
    number = lambda j: F.aggregate(F.sequence(F.lit(0), F.lit(GENRES_PER_NUMBER - 1)), F.lit(0.0), lambda total, i: total + bit(j, i))
    return F.transform(F.sequence(F.lit(0), F.lit(numbers - 1)), lambda j: number(j).cast("float"))


def different_genres(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of zeros and ones for each different set of genres, and the set of each film."""
    kinds, kind = np.unique(numbers, axis=0, return_inverse=True)
    bits = kinds.astype("i8")[:, :, None] >> np.arange(GENRES_PER_NUMBER) & 1
    return bits.reshape(len(kinds), -1).astype("f8"), kind.ravel()


def pick(scores: np.ndarray, kind: np.ndarray, genres: np.ndarray, k: int, weight: float) -> tuple[list[int], list[float]]:
    """Places of the picked films, in order, and their overlap with those before; the first of equals wins."""
    sizes, overlap, left = genres.sum(axis=1), np.zeros(len(genres)), scores.copy()
    places, overlaps = [], []
    for _ in range(min(k, len(scores))):
        at = int(np.argmax(left - weight * overlap[kind]))
        places.append(at)
        overlaps.append(float(overlap[kind[at]]))
        left[at] = -np.inf
        shared = genres @ genres[kind[at]]
        overlap = np.maximum(overlap, shared / np.maximum(sizes + sizes[kind[at]] - shared, 1))
    return places, overlaps


def first_of_each_kind(scores: np.ndarray, kind: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best films of each kind, in ascending order."""
    order = np.lexsort((-scores, kind))
    begins = np.searchsorted(kind[order], kind[order])
    return np.sort(order[np.arange(len(order)) - begins < k])


def _picked_rows(members: list, picked: list[tuple]) -> pd.DataFrame:
    """One frame of what each member was given: film ids, scores and overlaps in order of picking."""
    ids, scores, overlaps = ([np.asarray(p[i]) for p in picked] for i in range(3))
    sizes = [len(x) for x in ids]
    ranks = np.concatenate([np.arange(1, n + 1, dtype="i4") for n in sizes])
    return pd.DataFrame({"member_id": np.repeat(members, sizes), "rank": ranks, "film_id": np.concatenate(ids), "score": np.concatenate(scores), "overlap": np.concatenate(overlaps)})


def _picked(ids: np.ndarray, scores: np.ndarray, kind: np.ndarray, genres: np.ndarray, k: int, weight: float) -> tuple:
    places, overlaps = pick(scores, kind, genres, k, weight)
    return ids[places], scores[places], overlaps


def _near_films(members: np.ndarray, films: np.ndarray, k: int, slack: float):
    """Each member's place with the films, in ascending order, that score within ``slack`` of the k-th best."""
    for query, film, score in blocks.near_best(members, films, k, slack):
        order = np.lexsort((film, query))
        film, score = film[order], score[order]
        found, begins = np.unique(query, return_index=True)
        for member, a, b in zip(found, begins, [*begins[1:], len(query)]):
            yield member, film[a:b], score[a:b]


def _block_rows(batches, rank: int, k: int, weight: float, whole: bool):
    """Picks of each member when the block is the whole catalogue, else all films that may be picked."""
    for frame in batches:
        for row in frame.itertuples(index=False):
            films, ids = np.stack([row.c_feats]).reshape(len(row.c_ids), -1).astype("f8"), np.asarray(row.c_ids)
            members = np.stack([row.q_feats]).reshape(len(row.q_ids), -1).astype("f8")
            genres, kind = different_genres(films[:, rank:])
            near_films = _near_films(members, films[:, :rank], k, weight + 1e-9)
            while some := list(islice(near_films, MEMBERS_PER_FRAME)):
                found = []
                for _, near, scores in some:
                    may = first_of_each_kind(scores, kind[near], k)
                    near, scores = near[may], scores[may]
                    found.append(_picked(ids[near], scores, kind[near], genres, k, weight) if whole else (ids[near], scores, near))
                asked = np.asarray(row.q_ids)[[member for member, _, _ in some]]
                if whole:
                    yield _picked_rows(asked, found)
                else:
                    near = np.concatenate([f[2] for f in found])
                    yield pd.DataFrame({"member_id": np.repeat(asked, [len(f[0]) for f in found]), "film_id": ids[near], "score": np.concatenate([f[1] for f in found]), "genres": list(films[near, rank:])})


def _merged_rows(batches, k: int, weight: float):
    for frame in batches:
        for member, ids, scores, numbers in frame.itertuples(index=False):
            genres, kind = different_genres(np.stack(numbers))
            yield _picked_rows([member], [_picked(ids, scores, kind, genres, k, weight)])


def recommend_diverse(
    member_factors: DataFrame, film_factors: DataFrame, films: DataFrame, k: int = 10, weight: float = 0.5, candidate_block: int = blocks.DEFAULT_CANDIDATE_BLOCK
) -> DataFrame:
    """k films for every member with factors: ``(member_id, rank, film_id, score, overlap)`` in order of picking.

    Each pick has the greatest ``score - weight * overlap``, where ``overlap`` is its
    greatest overlap with a film picked before: the genres that both have among those that
    either has.  Ties go to the smaller film id.  Films without a catalogue row or without
    genres overlap with none.  ``weight`` must not be negative; with 0 these are the k best films.
    """
    if weight < 0:
        raise ValueError("weight must not be negative")
    flags = films.groupBy("film_id").agg(F.max("genre_flags").alias("flags"))
    numbers = max(1, -(-(flags.agg(F.max(F.size("flags"))).first()[0] or 0) // GENRES_PER_NUMBER))
    vectors = film_factors.join(flags, "film_id", "left").select(F.col("film_id").alias("id"), F.concat("features", genre_numbers(F.col("flags"), numbers)).alias("features"))
    members = member_factors.select(F.col("member_id").alias("id"), "features")
    n_members, n_films, length, cores = blocks._sizes(members, vectors, None)
    if not n_films:
        return member_factors.sparkSession.createDataFrame([], _PICKED)
    layout = blocks.plan_layout(n_members, n_films, length, cores, candidate_block=candidate_block)
    pairs = blocks.block_pairs(blocks.pack_queries(members, layout), blocks.pack_candidates(vectors, layout), layout)
    whole, rank = layout.candidate_blocks == 1, length - numbers
    rows = lambda frames: _block_rows(frames, rank, k, weight, whole)
    if whole:
        return pairs.mapInPandas(rows, _PICKED)
    some = pairs.mapInPandas(rows, "member_id bigint, film_id bigint, score double, genres array<float>")
    lists = some.groupBy("member_id").agg(F.array_sort(F.collect_list(F.struct("film_id", "score", "genres"))).alias("f"))
    return lists.select("member_id", "f.film_id", "f.score", "f.genres").mapInPandas(lambda frames: _merged_rows(frames, k, weight), _PICKED)
