"""Licence notices against a plain search."""

import random
import re

from labtrail.llm.notices import NOTICES, PHRASES, find_notices

TEXTS = "doc_id long, text string, words string, spots int"


def plain(text):
    """Places and labels of the phrases in the words of ``text``."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    hits = [(i, n.label) for n in PHRASES for i in range(len(words)) if words[i:i + len(n.key.split())] == n.key.split()]
    places = [i for i, _ in hits]
    return len(words), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in hits}))


def test_phrases_equal_plain_search(spark):
    draw = random.Random(6)
    pieces = ["cc", "BY", "by", "general", "public", "License", "all rights", "reserved", "all", "rights", "été", "K", "x1", "\x00", "--", "İ", "名"]
    texts = [None, "", " ,. ", "CC-BY", "Kc by", "all rights reserved" * 2, "cc by " * 5000, "word " * 200_000 + "(c) All Rights Reserved."]
    texts += [draw.choice([" ", "-", ", "]).join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(300)]
    rows = [(i, text, "extra", 1) for i, text in enumerate(texts)] + [(3, texts[3], None, None), (None, texts[3], None, None)]
    result = find_notices(spark.createDataFrame(rows, TEXTS).repartition(4)).collect()
    found = sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in result), key=str)
    assert found == sorted(((r[0], *plain(r[1])) for r in rows), key=str)
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in result)


def test_notices_with_some_words_changed(spark):
    whole = [(i, f"# intro\n{n.text.upper()}, etc.", None, None) for i, n in enumerate(NOTICES)]
    changed = [
        (100, "Permission is hereby granted free of charge to every person getting a copy of this program", None, None),
        (101, "Apache License, Version 2.0", None, None),
        (102, "free of charge, to any person obtaining a copy", None, None),
        (103, "source and binary forms of the verb", None, None),
    ]
    labels = {r.doc_id: (r.labels.split(","), r.score) for r in find_notices(spark.createDataFrame(whole + changed, TEXTS)).collect()}
    for i, notice in enumerate(NOTICES):
        assert notice.label in labels[i][0] and labels[i][1] == 1
    assert labels[100][0] == ["mit"] and 0.6 <= labels[100][1] < 1
    assert labels[101][0] == ["apache-2.0"]
    assert labels[102] == labels[103] == ([""], 0)


def test_runs_without_python_or_shuffled_texts(spark):
    assert find_notices(spark.createDataFrame([], TEXTS)).collect() == []
    plan = find_notices(spark.createDataFrame([(1, "cc by", None, None)], TEXTS))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
