"""Checks of the text operators against brute force, exact round trips and held-out labels.

All texts, names and addresses here are made up for the tests.
"""

import os
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import (
    language, likelihood, near_copies, nearest, packing, personal_data, pieces, quality, spot_signatures, toxicity,
)

SYLLABLES = "ba co di fu ga he li mo nu pe ra so ti vu".split()
ODD = [None, "", " ", "one", "é ß 中文 😀", "a" * 30_000, "word " * 8_000, "\n\t\x1c x"]
SCHEMA = "doc_id long, text string, lang string, score string, key string"


def prose(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "of", "and"]) if draw.random() < 0.3 else "".join(draw.choices(SYLLABLES, k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list:
    base = [prose(i) for i in range(30)]
    near = [text.replace(text.split()[40], "changed", 1) for text in base[:10]]
    return [*base, *near, base[0], base[0], *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_links_match_all_pairs(docs, texts):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}

    sets = [*map(shingles, texts), shingles(texts[3])]
    want = Counter()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            want[i] += i != j and bool(a) and len(a & b) >= 0.8 * len(a | b)
    found = by_id(near_copies.link(docs))
    assert all(found[i]["n_links"] == want[i] for i in range(len(texts)))
    assert found[30]["class_id"] == found[40]["class_id"] == 0


def test_likelihood_counts_match_word_counts(docs, texts):
    found = by_id(likelihood.score(docs, F.col("doc_id") % 5 == 1))
    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(w for i, words in enumerate([*tokens, tokens[3]]) if (i if i < len(tokens) else 3) % 5 != 1 for w in words)
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        want = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[i]["base_score"] == pytest.approx(want)
        assert found[i]["n_known"] == sum(counts[w] > 0 for w in words)
        assert found[i]["score"] < 0


def test_packing_keeps_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.vocabulary())
    rows = packing.pack(docs.dropDuplicates(["doc_id"]), packing.vocabulary()).orderBy("doc_id", "start").collect()
    found, filled = {}, Counter()
    for row in rows:
        found.setdefault(row["doc_id"], []).extend(np.frombuffer(row["ids"], np.uint32).tolist())
        filled[row["sequence_id"]] += row["length"]
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert max(filled.values()) <= packing.WINDOW


def test_packing_brings_related_documents_of_all_partitions_together(spark):
    """Each document fills a window, so the next one to start in its last window is its nearest."""
    def about(topic: int, seed: int) -> str:
        draw, name = random.Random(seed), random.Random(topic)
        names = ["".join(name.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(60)]
        return " ".join(draw.choices(names, k=1200))

    rows = [(i, about(i % 10, i)) for i in range(20)]
    docs = spark.createDataFrame(rows[:10], "doc_id long, text string").coalesce(1).union(
        spark.createDataFrame(rows[10:], "doc_id long, text string").coalesce(1)
    )
    held = {}
    for row in packing.pack(docs, packing.vocabulary()).collect():
        held.setdefault(row["doc_id"], set()).add(row["sequence_id"])
    assert all(held[i] & held[i + 10] for i in range(10))


def test_lowest_ranks_of_each_document():
    draw = np.random.default_rng(2)
    docs = [draw.integers(0, 9, n).astype(np.int32) for n in (0, 1, 4, 0, 30, 2, 0)]
    got = packing.lowest(np.concatenate(docs), np.array([len(x) for x in docs]), 8)
    want = [[*np.unique(x[x < 8])[: packing.SORT_TOKENS], 8, 8, 8][: packing.SORT_TOKENS] for x in docs]
    # A rank of ``none`` or more stands for a token that no other document holds.
    assert np.minimum(got, 8).tolist() == np.array(want).tolist()
    assert packing.lowest(np.zeros(0, np.int32), np.zeros(0, np.int64), 8).shape == (0, packing.SORT_TOKENS)


def test_windows_fill_with_all_related_documents():
    """Sixty short documents share a token with the first; as many others, which share none with it, lie between."""
    related = [np.array([7, 100 + i, 1], np.uint32) for i in range(60)]
    others = [np.array([8, 200 + i, 1], np.uint32) for i in range(60)]
    docs = [x for pair in zip(related, others, strict=True) for x in pair]
    assert packing.related_order(docs, 180, 180)[:60] == list(range(0, 120, 2))


def test_long_documents_are_related_by_any_shared_token():
    """The first and last document share one token; each shares rarer ones with documents in between."""
    own = [np.arange(100 * i, 100 * i + 40) for i in range(1, 3)]
    docs = [np.array([*x, 1], np.uint32) for x in ([*own[0], 7], own[0], [900], own[1], [*own[1], 7])]
    scores = packing.LexicalIndex(docs).scores(0)
    assert scores[1] > scores[4] > 0 == scores[2] == scores[3]


def test_common_tokens_count_alike_for_all_pairs_and_one_by_one(monkeypatch):
    """Scores are whole numbers, so both ways give equal ones. The tokens are random."""
    random = np.random.default_rng(1)
    docs = [np.append(random.geometric(0.05, random.integers(0, 60)) + 1, 1).astype(np.uint32) for _ in range(80)]
    paired = packing.LexicalIndex(docs)
    monkeypatch.setattr(packing, "MOST_PAIRED", 0)
    single = packing.LexicalIndex(docs)
    assert len(paired.doc) < len(single.doc) / 2  # most tokens are common
    for seed, own in enumerate(docs):
        scores = paired.scores(seed)
        assert scores.tolist() == single.scores(seed).tolist()
        related = {d for d, other in enumerate(docs) if set(own[:-1]) & set(other[:-1])}
        assert {seed, *np.flatnonzero(scores)} == {seed, *related}


def test_pieces_match_the_library_and_decode(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    model, encoded = SentencePieceProcessor(model_file=path), pieces.encode(docs, path)
    assert all(row["ids"] == model.encode(texts[i] or "") and row["round_trip"] for i, row in by_id(encoded).items())
    assert all(row["text"] == (texts[i] or "") for i, row in by_id(pieces.decode(encoded, path)).items())


def test_personal_data_is_found_and_removed(spark):
    text = "é jo@mail.example.com_b@c.de 10.0.0.255 10.0.0.256 x 4111 1111-1111 1111 +1 (555) 123-4567"
    near = [f"number {i} quixotic zanzibar kim@corp.example.com sends greetings {i}" for i in range(3)]
    rows = spark.createDataFrame(list(enumerate([text, *near, *ODD])), "doc_id long, text string")
    found = by_id(personal_data.findings(rows))
    spans = [(e["kind"], text[e["start"] : e["end"]]) for e in found[0]["entities"]]
    assert [kind for kind, _ in spans] == ["email", "email", "ip", "card", "phone"]
    assert spans[0][1] == re.search(r"[\w.]+@[a-z.]+", text)[0]
    assert {near[0][s["start"] : s["end"]] for s in found[1]["terms"]} >= {"quixotic", "zanzibar"}
    clean = by_id(personal_data.sanitise(rows))
    assert clean[0]["text"] == "é [email][email] [ip] 10.0.0.256 x [card] [phone]" and clean[4]["text"] is None


def test_terms_disclose_an_entity_from_anywhere_in_a_text(spark):
    far = " ".join(["the of and"] * 20)
    texts = [f"Quixana {i} {far} kim@corp.example.com {far} quixana" for i in range(3)]
    rows = spark.createDataFrame(list(enumerate([*texts, *[far] * 12])), "doc_id long, text string")
    found = by_id(personal_data.findings(rows))
    for i, text in enumerate(texts):
        assert [text[s["start"] : s["end"]] for s in found[i]["terms"]] == ["Quixana", "quixana"]


def test_terms_disclose_groups_of_entities_anywhere_in_a_text(spark):
    """Every address stands once; only its domain recurs. The name is far from the address, and comes twice."""
    far = " ".join(["the of and"] * 20)
    texts = [f"Dear Quixana, {far} p{i}.q@zanzi.example.com {far} yours quixana" for i in range(4)]
    rows = [*texts, *(f"{far} r{i}@other{i}.example.com" for i in range(4)), *[far] * 12]
    rows = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = by_id(personal_data.findings(rows))
    for i, text in enumerate(texts):
        assert [text[s["start"] : s["end"]] for s in found[i]["terms"]].count("Quixana") == 1
        assert {text[s["start"] : s["end"]].lower() for s in found[i]["terms"]} == {"dear", "quixana", "yours"}
    assert all(found[i]["terms"] is None for i in range(4, 20))
    assert "quixana" not in by_id(personal_data.sanitise(rows))[0]["text"].lower()


def test_fingerprints_follow_the_text(docs):
    found = by_id(spot_signatures.fingerprint_edits(docs))
    assert found[0]["fingerprint"] == found[40]["fingerprint"] != found[1]["fingerprint"]
    assert found[5]["near_edited"] > found[5]["near_next"]


def test_nearest_codes_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(400, 64))
    vectors[100:250] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(999, None)], "id long, v array<double>")
    rows = rows.select("id", nearest.code("v").alias("code"))
    found = nearest.nearest(rows.where("id % 50 = 0"), rows, 5).collect()
    for query in range(0, 400, 50):
        distance = ((vectors > 0) != (vectors[query] > 0)).sum(1)
        want = np.lexsort((np.arange(400), distance))[:5].tolist()
        assert [r["neighbour"] for r in sorted(found, key=lambda r: r["rank"]) if r["query"] == query] == want


@pytest.mark.parametrize(("operator", "word"), [(toxicity, "vilest"), (quality, "###")])
def test_classifiers_learn_from_labels(spark, operator, word):
    rows = [(prose(i) + f" {word} {word}ba {word}" * (i % 2), i % 2) for i in range(400)]
    model = operator.train(spark.createDataFrame(rows[:300], "text string, label int"))
    held = spark.createDataFrame([*rows[300:], *((t, None) for t in ODD)], "text string, label int")
    scored = held.select("label", operator.score(model, "text").alias("score")).collect()
    assert np.mean([(r["score"] > 0.5) == r["label"] for r in scored if r["label"] is not None]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_pipeline_drops_all_that_is_called_toxic(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(toxicity, "train", lambda sample: None)
    monkeypatch.setattr(toxicity, "score", lambda model, text: F.col(text).cast("double"))
    docs = spark.createDataFrame([(1, "0.1"), (2, "0.3"), (3, "0.4"), (4, "0.9")], "doc_id long, text string")
    assert [row["doc_id"] for row in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()] == [1]


def test_pipeline_keeps_another_text_with_the_id_of_a_copy(spark):
    copy = prose(1, 200).split()
    copy[100] = "changed"
    rows = [(1, prose(1, 200)), (5, " ".join(copy)), (5, prose(2, 200))]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_language_by_context(spark):
    rows = [(prose(i), "xx") if i % 2 else (prose(i).replace("a", "ä"), "yy") for i in range(60)]
    model = language.train(spark.createDataFrame(rows[:40], "text string, lang string"))
    held = spark.createDataFrame([*rows[40:], (None, "und"), ("123 !", "und")], "text string, lang string")
    assert all(r["lang"] == r["found"]["lang"] for r in held.select("lang", language.predict(model, "text").alias("found")).collect())


def test_empty_tables_give_empty_results(empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    sample = empty.selectExpr("text", "cast(doc_id as int) label")
    results = [
        near_copies.link(empty), likelihood.score(empty, F.lit(False)), packing.pack(empty, packing.vocabulary()), pieces.encode(empty, path),
        personal_data.sanitise(empty), spot_signatures.fingerprint_edits(empty),
        empty.select(toxicity.score(toxicity.train(sample), "text")), empty.select(quality.score(quality.train(sample), "text")),
        empty.select(language.predict(language.train(empty), "text")),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_pipeline_packs_each_kept_text_once_and_whole(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    pieces, filled, next_start = corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect(), Counter(), Counter()
    for row in pieces:
        assert row["start"] == next_start[row["doc_id"]]
        next_start[row["doc_id"]] += row["length"]
        filled[row["sequence_id"]] += row["length"]
    assert dict(next_start) == {row["doc_id"]: row["doc_tokens"] for row in pieces}
    assert max(filled.values()) <= packing.WINDOW
    kept = [texts[doc_id] for doc_id in next_start]
    assert len(texts) / 4 < len(kept) < len(texts) and len(set(kept)) == len(kept)
