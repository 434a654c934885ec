"""Sharding, neighbour search, URL verdicts and the pipeline; all rows are invented."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import hilbert, neighbours, urls


def test_hilbert_neighbours_touch(spark):
    cells = spark.range(16**2).select(F.array((F.col("id") % 16).cast("int"), F.floor(F.col("id") / 16).cast("int")).alias("cell"))
    rows = sorted(cells.withColumn("at", hilbert.hilbert_index(F.col("cell"), 2)).collect(), key=lambda r: r["at"])
    assert [r["at"] for r in rows] == list(range(256))
    assert all(sum(abs(x - y) for x, y in zip(a.cell, b.cell)) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = [(i if i % 9 else None, "s" if i % 3 else f"t{i}", None if i % 5 == 0 else i, 1) for i in range(203)] * 2
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size int, slot int")
    dealt = hilbert.hilbert_shards(df, ["source", "size"], "doc_id").collect()
    places = {s: sorted(r.slot for r in dealt if r.shard == s) for s in range(16)}
    assert sum(map(len, places.values())) == 406 and {len(p) for p in places.values()} == {25, 26}
    assert all(p == list(range(len(p))) for p in places.values())
    assert hilbert.hilbert_shards(df.limit(0), ["source"], "doc_id").count() == 0


def test_filters_open_few_shards(spark, tmp_path):
    """Sources that start alike still lie apart, and file statistics exclude most shards."""
    rows = [(i, f"https://www.example.com/{chr(97 + i % 20)}", i * 7919 % 1000) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, size int")
    hilbert.write_shards(df, ["source", "size"], "doc_id", str(tmp_path / "shards"))
    ranges = []
    for file in (tmp_path / "shards").rglob("*.parquet"):
        groups = pq.ParquetFile(file).metadata
        columns = {groups.schema.column(c).name: c for c in range(groups.num_columns)}
        stats = [groups.row_group(g).column(columns[c]).statistics for c in ("source", "size") for g in range(groups.num_row_groups)]
        ranges.append([(min(s.min for s in some), max(s.max for s in some)) for some in (stats[: len(stats) // 2], stats[len(stats) // 2 :])])
    opened = lambda at, value: sum(r[at][0] <= value <= r[at][1] for r in ranges)
    assert len(ranges) == 16
    assert np.mean([opened(0, f"https://www.example.com/{chr(97 + i)}") for i in range(20)]) <= 7
    assert np.mean([opened(1, size) for size in range(0, 1000, 50)]) <= 7
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 4000


def test_neighbour_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 24)).astype("f4")
    vectors[100:400] = vectors[50]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame([*rows, *bad], "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas()
    unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        least = np.sort(scores)[-5]
        hits += (found[found.query_id == query].score >= least - 1e-9).sum()
    assert hits >= 0.95 * 5 * 60 and len(found) == 300
    assert found[found.query_id == 50].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("size", [3, 50, 200])
def test_small_tables_give_all_nearest(spark, size):
    vectors = np.random.default_rng(size).standard_normal((size, 24)).astype("f4")
    rare = [(1000 + i, v[:8].tolist()) for i, v in enumerate(vectors[:9])]  # of another length
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *rare], "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table).toPandas().sort_values(["query_id", "rank"])
    for first, some in ((0, vectors), (1000, vectors[:9, :8])):
        unit = some.astype("f8") / np.linalg.norm(some.astype("f8"), axis=1, keepdims=True)
        for query, scores in enumerate(unit @ unit.T):
            best = [first + i for i in np.argsort(-scores) if i != query][:5]
            assert found[found.query_id == first + query].vec_id.tolist() == best


def test_url_rules_and_words(spark):
    known = {
        "http://A.Net/x": ("a.net", "/x", "net/", "block"),
        "http://m.example.net/en/1?q": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://casino-win.example.com?x": ("casino-win.example.com", "", None, "block"),
        "nothing": ("", "", None, "allow"),
    }
    others = [f"http://good{chr(97 + i % 20)}.example.com/en/{i}" for i in range(60)]
    others += [f"http://casino-{chr(97 + i)}.example.com/en/{i}" for i in range(15)]
    rows = [*((i, u) for i, u in enumerate(known)), (None, None), *((100 + i, u) for i, u in enumerate(others))]
    pages = spark.createDataFrame([(i, u, "<p>good words win</p>") for i, u in rows], "page_id bigint, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages).collect()}
    assert len(got) == len(rows) and [got[i] for i in range(len(known))] == list(known.values())
    assert urls.segment("goodwords", {"good": -2.0, "words": -3.0}) == ["good", "words"]
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    from tests.llm.test_text_operators import documents, prose

    item = prose(900, 40)
    docs = documents(spark, [*(prose(i, 100) for i in range(20)), prose(3, 100), f"{prose(800)} {item}", None, ""])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == {*range(20), 22}
