"""Line rules, heap clustering and ranked search against plain versions of the same results.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import heap_clusters, line_rules, packing, ranked_search, spot_signatures
from tests.llm.test_text_operators import ODD, SCHEMA, prose

MENU = "Home | Shop | Boots | Tents | Contact"
NOTICE = "All rights reserved."


def sentences(seed: int, lines: int = 6) -> str:
    return "\n".join(f"{prose(100 * seed + i, 12)}." for i in range(lines))


@pytest.fixture(scope="module")
def texts() -> list:
    repeated = " ".join(["one two three four five six"] * 4) + " " + prose(7, 40)
    return [
        *map(sentences, range(40)), sentences(1), repeated, f"{MENU}\n{sentences(2)}\n{NOTICE}\n\n{NOTICE}",
        "\n".join([MENU] * 9), " ".join(f"{w}!!" for w in sentences(3).split()), "É Ünï ß 中文 the The THE x1", *ODD,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


def plain_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = len({i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(5)})
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), repeated, len(lines) - len(set(lines))


def test_text_counts_match_plain_counts(docs, texts):
    judged = line_rules.judge(docs).select("doc_id", "score", "judged.*").collect()
    assert len(judged) == len(texts) + 1
    for row in judged:
        words, characters, repeated, copies = plain_counts(texts[row["doc_id"]])
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (words, characters, repeated, copies)
        assert row["base_failed"] == (words < 10 or 100 * repeated > 20 * words)


def test_failing_lines_go_and_prose_stays(docs, texts):
    kept = {row["doc_id"]: row for row in line_rules.clean(docs).collect()}
    assert all(kept[i]["text"] == texts[i] for i in range(41))
    assert kept[42]["text"] == sentences(2)  # without the menu and both notices
    assert not {41, 43, 44} & kept.keys()  # repeats, a menu alone, stray marks
    assert kept[0].asDict().keys() == set(docs.columns)


def plain_clusters(ids: list, vectors: np.ndarray, clusters: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:clusters]].copy()
    for step in range(rounds + 1):
        apart = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = apart.argmin(1)
        if step < rounds:
            for c in set(nearest.tolist()):
                centroids[c] = vectors[nearest == c].sum(0) // (nearest == c).sum()
    return nearest, apart.min(1)


@pytest.mark.parametrize("count,size", [(700, 1.0), (5, 1.0), (300, 1e7)])
def test_clusters_match_a_scan_of_all_distances(spark, monkeypatch, count, size):
    monkeypatch.setattr(heap_clusters, "BLOCK", 50)
    draw = np.random.default_rng(count)
    vectors = np.round(draw.normal(draw.integers(-2, 3, (count, 1)), 0.5, (count, 8)), 1) * size
    vectors[::3] = vectors[0]  # a third of all rows are copies
    odd = [None, [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    rows = [*enumerate(vectors.tolist()), *((count + i, x) for i, x in enumerate(odd))]
    table = spark.createDataFrame([(i, x, "clash") for i, x in rows], "id long, vector array<double>, cluster string")
    found, _ = heap_clusters.cluster(table.repartition(4), clusters=8, rounds=4, width=8, scale=4)
    nearest, apart = plain_clusters(range(count), np.floor(4 * vectors).astype(np.int64).astype(object), 8, 4)
    assert sorted(map(tuple, found.collect())) == list(zip(range(count), nearest.tolist(), apart.tolist(), strict=True))


def test_most_vectors_are_not_looked_at_again():
    draw = np.random.default_rng(1)
    centres = 100 * np.eye(8, dtype=np.int64)
    vectors = np.concatenate([centre + draw.integers(-3, 4, (200, 8)) for centre in centres])
    block = heap_clusters.Block.first(np.arange(len(vectors)), vectors, centres)
    moved = centres + 2
    assert block.follow(moved, heap_clusters.drifted(np.zeros(8), centres, moved)) == 0
    swapped = centres[::-1].copy()
    assert block.follow(swapped, heap_clusters.drifted(np.zeros(8), centres, swapped)) == len(vectors)


def test_no_vectors_give_no_clusters(spark):
    found, centroids = heap_clusters.cluster(spark.createDataFrame([], "id long, vector array<float>"))
    assert found.count() == 0 and len(centroids) == 0


def plain_ranking(texts: list, queries: list, most: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    docs = [(i, Counter(terms(text))) for i, text in texts if terms(text)]
    words = sum(sum(doc.values()) for _, doc in docs)
    held_by = Counter(term for _, doc in docs for term in doc)
    hits = []
    for name, query in queries:
        scores = []
        for i, doc in docs:
            norm = 75 + 25 * sum(doc.values()) * len(docs) // words
            weight = lambda term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held_by[term] + 1)))
            score = sum(weight(t) * (10**9 * doc[t] // (1000 * doc[t] + 12 * norm)) for t in terms(query) if t in doc)
            scores.append((-score, i))
        hits += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1)]
    return sorted(hits)


@pytest.mark.parametrize("shard,block", [(20_000, 64), (15, 2)])
def test_search_ranks_like_a_scan_of_all_documents(spark, monkeypatch, docs, texts, shard, block):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "SHARD", shard)
    monkeypatch.setattr(ranked_search, "PART_BYTES", 4000)
    queries = [*((i, texts[i][:90]) for i in range(0, 40, 3)), (90, "the the THE of and"), (91, ""), (92, None), (93, "no-such-term"), (94, texts[-4])]
    asked = spark.createDataFrame([(i, text, 0) for i, text in [*queries, queries[0]]], "id long, text string, rank int")
    found = ranked_search.search(docs, asked, most=7)
    assert sorted(map(tuple, found.collect())) == plain_ranking([*enumerate(texts), (3, texts[3])], queries, 7)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    asked = spark.createDataFrame([(1, "the")], "id long, text string")
    assert ranked_search.search(nothing, asked).count() == 0
    assert ranked_search.search(nothing, asked.where("id > 1")).count() == 0
    assert line_rules.clean(nothing).count() == 0


def test_special_tokens_are_encoded_like_the_library(docs):
    import pyarrow as pa

    words = packing.tokenizer(packing.vocabulary())
    some = ["a <|endoftext|> Bc.", "<|STARTOFTEXT|> d,", "", "plain, words."]
    ids = [np.frombuffer(x, words.stored_type).tolist() for x in words.encode(pa.array(some)).to_pylist()]
    assert ids == [words.tokenizer.encode(text, add_special_tokens=False).ids for text in some]


def test_likeness_is_the_exact_share_of_common_signatures(docs):
    rows = sorted(spot_signatures.fingerprint_edits(docs).collect(), key=lambda row: -row["doc_id"])
    sets = [set(row["fingerprint"].split()) for row in rows]
    for row, own, following in zip(rows, sets, sets[1:] + sets[:1], strict=True):
        edited = set(row["edited_fingerprint"].split())
        assert row["near_edited"] == len(own & edited) / len(own | edited)
        if row["doc_id"] != 3 and row["doc_id"] != 4:  # a repeated id has no fixed place next to its twin
            assert row["near_next"] == len(own & following) / len(own | following)


def test_small_likeness_is_not_rounded_down(spark):
    sets = spark.createDataFrame([(list(range(100)), list(range(99, 199)))], "a array<int>, b array<int>")
    assert sets.select(spot_signatures.likeness(sets["a"], sets["b"])).first()[0] == 1 / 199


def test_marks_at_the_end_of_words_are_encoded_like_the_library():
    """The capital dotted I and the Devanagari qa become a letter and a mark, which joins the marks after it."""
    import pyarrow as pa

    words = packing.tokenizer(packing.vocabulary())
    some = ["\u0130, a\u0130*** \u0915\u0958. x", "Word$$$ word*** (word) word.,;!? 5a! a5.", "it's. don't... 's. a'. a'' '. .'s", "a_b_ __ -a- \u00df! cafe\u0301."]
    ids = [np.frombuffer(x, words.stored_type).tolist() for x in words.encode(pa.array(some)).to_pylist()]
    assert ids == [words.tokenizer.encode(text, add_special_tokens=False).ids for text in some]
