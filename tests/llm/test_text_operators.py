"""Operators on texts against brute-force versions; all texts are invented."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrank.llm import decontaminate, pieces, quality, repeats, simhash, token_files, toxicity
from reelrank.llm.words import WordCodes

SCHEMA = "doc_id bigint, text string, lang string, source string, root bigint, f string"
ODD = ["", None, " ", "  a  b ", "tab\t x\n\n y  z  ", "it's  don't\n", "▁▁ x", "a\u0085 b 12 3.5 !!! 你好 😀😀", "x <|endoftext|> y", "word " * 400]


def documents(spark, texts):
    """Rows with repeated and null ids and with columns that the operators use themselves."""
    rows = [(i, t, "en", "s", 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, texts[0], None, None, None, None)], SCHEMA)


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_hold_the_library_ids(spark, tmp_path):
    docs = documents(spark, [*ODD, prose(1)])
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer("byte_bpe_50k.json"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), 0
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert [r.doc_id for r in rows] == [None, 0, *range(len(ODD) + 1)]
    for row in rows:
        assert row.start == start
        assert row.ids == [*library.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        start += len(row.ids)


def test_pieces_are_the_best_segmentation(spark):
    model = pieces.load_model(tokenizer("piece_bpe_32k.model"))
    texts = [t or "" for t in ODD] + [prose(2), "Grüße aus Köln, où ça?"]
    codes = model.encode(texts)
    assert model.decode(codes) == texts
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1  # unigram, with the same log scores
    score = {i: s for i, s in model.pieces.values()}
    for i, piece in enumerate(proto.pieces):
        piece.score = score.get(i, piece.score)
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text, code in zip(texts, codes):
        if "▁" not in text:  # the library takes that sign for a space
            total = lambda ids: sum(score.get(i, model.unknown) for i in ids)
            assert total(np.frombuffer(code, "<i4").tolist()) == pytest.approx(total(library.encode(text)), rel=1e-5)
    assert all(r.restored for r in pieces.encode_documents(documents(spark, ODD), tokenizer("piece_bpe_32k.model")).collect())


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    texts = [*ODD, *(prose(i, 300) for i in range(10))]
    texts += [f"{t} more" for t in texts[-10:]] + [texts[-3].upper()]
    docs = documents(spark, texts)
    prints = [brute_fingerprint(r.text) for r in docs.collect()]
    ids = [r.doc_id for r in docs.collect()]
    group = list(range(len(ids)))
    for _ in ids:
        group = [min(group[j] for j in range(len(ids)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(ids))]
    smallest = {g: min(i for i, h in zip(ids, group) if h == g and i is not None) for g in set(group)}
    expected = Counter((i, f"{p:016x}", smallest[g]) for i, p, g in zip(ids, prints, group))
    assert Counter(map(tuple, simhash.near_duplicate_groups(docs).collect())) == expected
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(5)
    prints = {0} | {sum(1 << b for b in rng.sample(range(64), 2)) for _ in range(60)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    from reelrank.llm.components import connected_components

    roots = connected_components(simhash.fingerprint_links(spark.createDataFrame(signed, "f bigint"))).collect()
    assert len(roots) == len(prints) and len({r.root for r in roots}) == 1


@pytest.mark.parametrize("most", [20_000, 1])
def test_repeats_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_STRETCHES", most)
    length, shared = 24, prose(3, 12)
    texts = [None, "", "ab", "z" * 60, "äöü" * 20, prose(4), prose(4), f"{prose(5)} {shared} {prose(6)}", f"{shared} {prose(7)}", f"{prose(8)}{shared[5:50]}"]
    docs = documents(spark, texts)
    raw = [(r.text or "").encode() for r in docs.collect()]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    kept = []
    for text in raw:
        gone = {i + k for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for k in range(length)}
        kept.append(bytes(b for i, b in enumerate(text) if i not in gone).decode(errors="ignore"))
    cut = repeats.without_repeats(docs, length)
    assert cut.columns == docs.columns
    assert Counter((r.doc_id, r.text or "") for r in cut.collect()) == Counter(zip((r.doc_id for r in docs.collect()), kept))


def test_removed_bytes_equal_brute_force(spark, tmp_path):
    """All columns of the report, for repeats of 400 bytes and more."""
    shared = prose(31, 120)
    texts = [*ODD, "z" * 900, prose(32, 40), f"{prose(33)} {shared} é {shared[:500]}", f"{shared[100:]}{prose(34)}", prose(35, 300), prose(35, 300)]
    docs = documents(spark, texts).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    raw = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    seen = Counter(t[i : i + 400] for t in raw.values() for i in range(len(t) - 399))
    expected = {}
    for doc, text in raw.items():
        gone = {i + k for i in range(len(text) - 399) if seen[text[i : i + 400]] > 1 for k in range(400)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        expected[doc] = (len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in repeats.repeated_passages(spark, str(tmp_path)).collect()} == expected


def test_cut_passages_count_as_runs():
    assert repeats.kept_parts(b"0123456789", [{"start": 1, "end": 3}, {"start": 3, "end": 5}, {"start": 7, "end": 8}]) == (b"05689", 2)
    assert hashlib.sha256(repeats.kept_parts(b"ab", None)[0]).hexdigest() == hashlib.sha256(b"ab").hexdigest()


def test_benchmark_copies_are_found_when_edited(spark):
    item = prose(10, 40)
    words = item.split()
    edited = " ".join("changed" if i % 7 == 3 else w for i, w in enumerate(words))
    docs = documents(spark, [f"{prose(11)} {item} {prose(12)}", f"{prose(13)} {edited}", prose(14, 500), None, ""])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(15, 30))], "item_id bigint, text string")
    found = decontaminate.benchmark_copies(docs, benchmark).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == {(0, 1): 2, (None, 1): 1, (1, 1): 1}
    assert sorted(r.doc_id for r in decontaminate.without_benchmark(docs, benchmark).collect()) == [2, 3, 4]


def test_large_benchmarks_are_searched_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 70)
    items = [prose(30 + i, 30) for i in range(12)]
    docs = documents(spark, [*(f"{prose(50 + i)} {item}" for i, item in enumerate(items)), prose(70), None])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert len(list(decontaminate.index_blocks(benchmark))) == 6
    found = decontaminate.benchmark_copies(docs.where("doc_id IS NOT NULL"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(12)}
    assert sorted(r.doc_id for r in decontaminate.without_benchmark(docs, benchmark).collect()) == [12, 13]


def test_copies_of_items_from_one_template_are_found(spark):
    words = prose(20, 40).split()
    variant = lambda word: " ".join([*words[:20], word, *words[21:]])
    items = [variant(f"word{i}") if i < 34 else prose(100 + i, 40) for i in range(100)]
    docs = documents(spark, [f"{prose(21)} {variant('another')} {prose(22)}", prose(23)])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontaminate.benchmark_copies(docs.where("doc_id IS NOT NULL"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, i) for i in range(34)}
    assert all(r.score > 0.95 for r in found)
    assert 0 not in {r.doc_id for r in decontaminate.without_benchmark(docs, benchmark).collect()}


def test_word_tables_are_freed_and_filled_again():
    first, second = WordCodes(lambda words: [w.upper() for w in words]), WordCodes(lambda words: [len(w) for w in words])
    assert first.load([["a", "bc"]]) == {"a": "A", "bc": "BC"}
    assert second.load([["bc"]]) == {"bc": 2} and first.table == {}
    WordCodes.forget()
    assert second.table == {} and second.load([["a"]]) == {"a": 1}


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    texts = [prose(i, 80) for i in range(400)]
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [f"{t} {rng.choice(['badword', 'vileness'])} {prose(1000 + i, 30)}" if bad else t for i, (t, bad) in enumerate(zip(texts, toxic))]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([*((i, int(b)) for i, b in enumerate(toxic)), (None, 1), (1, None)], "doc_id bigint, toxic int")
    rows = [r for r in toxicity.score_toxicity(docs, labels).collect() if r.held_out]
    assert rows and all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows)
    assert np.mean([r.predicted == toxic[r.doc_id] for r in rows]) > 0.95
    assert toxicity.without_toxic(docs, labels).columns == docs.columns


def test_words_are_counted_in_tasks_with_one_class(spark):
    table = spark.createDataFrame([(i, "some words", int(i > 5)) for i in range(10)] + [(10, "", 0)], "doc_id bigint, text string, toxic int")
    evidence = toxicity.find_evidence(table.repartition(20, "doc_id"))
    assert evidence.documents == (7, 4)


@pytest.mark.parametrize("toxic, harmless", [(5, 100), (10, 60), (20, 20), (100, 300)])
def test_clean_documents_stay_whatever_the_labels(spark, toxic, harmless):
    # The toxic texts have nothing in common, so there is little or no evidence to learn.
    docs = documents(spark, [prose(i, 60) for i in range(toxic + harmless)] + ["", None])
    labels = spark.createDataFrame([(i, int(i < toxic)) for i in range(toxic + harmless)], "doc_id bigint, toxic int")
    rows = [r for r in toxicity.score_toxicity(docs, labels).collect() if r.doc_id is None or r.doc_id >= toxic]
    assert np.mean([r.predicted for r in rows]) < 0.05 and not any(r.predicted for r in rows if r.doc_id is None or r.doc_id >= toxic + harmless)


def test_toxic_words_count_beyond_the_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TOXIC_SAMPLE", 12)
    monkeypatch.setattr(toxicity, "OTHER_SAMPLE", 24)
    # Invented words stand for insults; each is in too few documents of the sample to be noticed there.
    vile = ["badword", "vileness", "nastiness", "rudeterm", "meanphrase", "slurlike"]
    texts = [f"{prose(i, 60)} {vile[i // 4 % 6]} {prose(1000 + i, 20)}" if i % 4 == 0 else prose(i, 80) for i in range(480)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(480)], "doc_id bigint, toxic int")
    rows = [r for r in toxicity.score_toxicity(documents(spark, texts), labels).collect() if r.held_out]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in rows]) > 0.95


def test_quality_tells_junk_from_prose(spark):
    texts = [prose(i) if i % 2 else " ".join(f"{w}%%%" for w in prose(i).split()) for i in range(100)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id bigint, quality int")
    judged = quality.site_quality(docs, quality.text_evidence(docs, labels), docs.source, docs.lang).collect()
    assert len(judged) == 102 and all(r.keep == bool(r.doc_id % 2) for r in judged if r.doc_id is not None)


def test_a_document_does_not_vouch_for_its_own_host(spark):
    """One document per host: whatever its text says, the site adds nothing to it."""
    docs = spark.createDataFrame([(i, p, f"host{i}", "x") for i, p in enumerate([0.1, 0.9, 0.9, 0.5])], "doc_id bigint, p double, host string, path string")
    judged = {r.doc_id: r for r in quality.site_quality(docs, docs.p, docs.host, docs.path).collect()}
    assert all(r.host_chance == pytest.approx(0.6) and r.path_chance == pytest.approx(0.6) for r in judged.values())
    assert all(judged[i].score == pytest.approx(p) for i, p in enumerate([0.1, 0.9, 0.9, 0.5]))


def test_empty_tables(spark):
    docs = documents(spark, ["a"]).limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    results = [
        toxicity.score_toxicity(docs, labels),
        simhash.near_duplicate_groups(docs),
        repeats.without_repeats(docs),
        decontaminate.benchmark_copies(docs, benchmark),
        decontaminate.without_benchmark(docs, benchmark),
        pieces.encode_documents(docs, tokenizer("piece_bpe_32k.model")),
        quality.site_quality(docs, quality.text_evidence(docs, labels), docs.source, docs.lang),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_counting_words_frees_the_table_of_an_earlier_job():
    codes = WordCodes(lambda words: words)
    codes.load([["some", "words"]])
    assert list(toxicity.count_words([])) == []
    assert WordCodes.in_use is None and not codes.table


def test_words_are_encoded_once_with_and_without_a_final_mark():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    encoded, whole = [], encoder._code_whole
    encoder._code_whole = lambda words: encoded.extend(words) or whole(words)
    # Made-up sentences with marks after letters, digits, spaces and other marks.
    texts = ["It rained, rained; rained! Then (rained) 7. é, é? ... ,", "a rained. don't, don't: x) ) ?! 12, naïve. naïve"]
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    assert [np.frombuffer(c, "<i4").tolist() for c in encoder.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoded.count("rained") == encoded.count("don't") == 1 and "rained," not in encoded
