"""Clustered neighbour search: exact cosines and high recall against the exact lists."""

import math

import pytest

from reelrank.operators import ranking
from reelrank.sources.tables import read_table
from tests.conftest import data_dir


def test_recall_and_exact_cosines(spark):
    ff = read_table(spark, data_dir("sf0.01"), "film_factors")
    exact = ranking.similar_films_all(ff).toPandas()
    approx = ranking.approx_similar_films_all(ff).toPandas()
    vec = {r.film_id: [float(x) for x in r.features] for r in ff.collect()}

    def cos(a, b):
        d = sum(x * y for x, y in zip(a, b))
        return d / (math.sqrt(sum(x * x for x in a)) * math.sqrt(sum(y * y for y in b)))

    sample = approx.sample(n=min(500, len(approx)), random_state=1)
    for r in sample.itertuples():
        assert r.similarity == pytest.approx(cos(vec[r.film_id], vec[r.similar_film_id]), rel=1e-6)
    assert approx.groupby("film_id").similar_film_id.nunique().max() <= 10
    kth = exact.groupby("film_id").similarity.min().rename("kth")
    merged = approx.merge(kth, on="film_id")
    hits = merged[merged.similarity >= merged.kth - 1e-12].groupby("film_id").size()
    wanted = exact[exact.similarity.notna()].groupby("film_id").size()
    recall = (hits.reindex(wanted.index).fillna(0) / wanted).clip(upper=1).mean()
    assert recall >= 0.9
