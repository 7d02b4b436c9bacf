"""Near duplicates, benchmark passages and top-k search against brute force."""

import math
import random
import re

import numpy as np
import pyarrow as pa

from labtrail.llm import jaccard
from labtrail.llm.decontamination import contaminated
from labtrail.llm.jaccard import near_duplicates
from labtrail.llm.nearest import SortedLists, nearest

DOCS = "doc_id long, text string, lang string"


def invented(draw, words, vocabulary=4000):
    return [f"w{draw.randrange(vocabulary)}" for _ in range(words)]


def edited(draw, words, share):
    return [f"new{draw.randrange(9999)}" if draw.random() < share else w for w in words]


def shingles(text):
    words = [w.lower() for w in re.split(r"[\x20\t-\r]+", text or "") if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def smallest_linked(rows):
    sets = {i: shingles(t) for i, t, _ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a, one in sets.items():
            for b, two in sets.items():
                if one and two and len(one & two) * 100 >= 75 * len(one | two):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    rows = [(0, None, "en"), (1, "", None), (2, " \n\t ", "en"), (3, "One two", "en"), (4, "one  TWO", "en"), (5, "x" * 200_000, "en")]
    for _ in range(6):
        origin = invented(draw, draw.choice([8, 40, 200]))
        rows += [(len(rows) + k, " ".join(edited(draw, origin, share)), "en") for k, share in enumerate([0, 0, 0.01, 0.02, 0.03, 0.05])]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == smallest_linked(rows)


def test_near_duplicates_with_missing_and_shared_ids(spark):
    draw = random.Random(9)
    rows = []
    for k in range(8):
        origin = invented(draw, 40 + k)
        # the second text has no id, the third has one that stands on other texts too
        rows += [(k, " ".join(origin), ""), (None, " ".join([*origin, "end"]), ""), (100, " ".join(["begin", *origin]), "")]
    found = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.component_id, r.n_shingles, r.doc_id or -1) for r in found) == sorted(
        (k, 36 + k + more, i or -1) for k in range(8) for more, i in ((0, k), (1, None), (1, 100)))


def test_words_of_few_texts_are_in_memory_at_once(monkeypatch):
    texts = pa.array([" ".join(f"w{i * k % 97}" for k in range(i % 9)) for i in range(1000)] + [None])
    sizes, hashes = [], jaccard.word_hashes
    monkeypatch.setattr(jaccard, "word_hashes", lambda part: sizes.append(len(part)) or hashes(part))
    sets = list(jaccard.shingle_sets(texts))
    assert len(sets) == sum(sizes) == len(texts) and max(sizes) <= 256
    assert all(np.array_equal(s, next(jaccard.shingle_sets(texts.slice(i, 1)))) for i, s in enumerate(sets))


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_passages_survive_replaced_words_and_clean_texts_stay(spark):
    draw = random.Random(5)
    items = [(k, " ".join(invented(draw, 30))) for k in range(5)] + [(9, None), (None, "no id here at all, so it is left out"), (10, "too short")]
    changed = items[1][1].split()
    changed[7], changed[20] = "other", "words"
    around = lambda text: " ".join([*invented(draw, 50), text, *invented(draw, 20)])
    docs = [(0, around(items[0][1].upper()), ""), (1, around(" ".join(changed)), ""), (2, around("too short"), ""), (3, None, ""), (4, items[2][1], "")]
    found = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.end_word, r.equal_words) for r in found) == [
        (0, 0, 50, 80, 30), (1, 1, 50, 80, 28), (4, 2, 0, 30, 30)]


def test_passages_quoted_in_part_or_with_words_put_in_or_left_out(spark):
    draw = random.Random(8)
    long, middle, short = invented(draw, 100), invented(draw, 12), invented(draw, 8)
    items = [(0, " ".join(long)), (1, " ".join(middle)), (2, " ".join(short)), (3, "Just three words")]
    around = lambda words: " ".join([*invented(draw, 50), *words, *invented(draw, 20)])
    docs = [
        (0, around(long[20:80]), ""), (1, around([*long[:50], "more", *long[50:]]), ""), (2, around(long[:50] + long[51:]), ""),
        (3, around([*middle[:6], "more", *middle[6:]]), ""), (4, around([*short[:4], "more", *short[4:]]), ""), (5, around(short[:4] + short[5:]), ""),
        (6, " just THREE\nwords", ""), (7, "just three words more", ""), (8, around(long[:10]), ""), (9, around(long[:8] + invented(draw, 30) + long[50:58]), "")]
    found = contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.end_word, r.equal_words) for r in found) == [
        (0, 0, 50, 110, 60), (1, 0, 50, 151, 100), (2, 0, 50, 149, 99), (3, 1, 50, 63, 12), (4, 2, 50, 59, 8), (5, 2, 50, 57, 7), (6, 3, 0, 3, 3)]


def test_top_k_equals_brute_force(spark):
    draw = random.Random(7)
    rows = [(i, [draw.gauss(0, 1) for _ in range(12)]) for i in range(400)]
    rows += [(400, rows[3][1]), (401, None), (402, [1.0, None]), (403, [math.nan] * 12), (404, [math.inf] * 12), (None, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    single = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.limit(401).collect()}
    found = {}
    for r in nearest(table, table.filter("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in range(0, 401, 50):
        scores = [(-sum(a * b for a, b in zip(single[query], v, strict=True)), i) for i, v in single.items() if i != query]
        assert found.pop(query) == [(i, -s) for s, i in sorted(scores)[:5]]
    assert not found


def test_repeated_queries_ask_once(spark):
    rows = [(i, [float(i % 7), float(-i)]) for i in range(90)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = table.filter("vec_id = 4")
    once = nearest(table, asked, 5).orderBy("rank").collect()
    assert len({r.vec_id for r in once}) == 5
    assert nearest(table, asked.union(asked).union(asked), 5).orderBy("rank").collect() == once


def test_top_k_stops_before_the_lists_end():
    draw = np.random.default_rng(5)
    vectors = np.floor(draw.normal(0, 1, (3000, 6)) * [4000, 900, 40, 20, 10, 5]).astype(np.int64)
    lists = SortedLists(np.arange(3000), vectors)
    queries = vectors[np.argsort(-np.abs(vectors[:, 0]))[:5]]
    found = list(lists.top(np.arange(-5, 0), queries, 3))
    assert lists.deepest < 3000
    for at, query in enumerate(queries):
        scores = vectors @ query
        assert [(i, s) for q, i, s in found if q == at - 5] == [(i, scores[i]) for i in np.lexsort((np.arange(3000), -scores))[:3]]
