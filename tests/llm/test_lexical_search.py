"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

from venuekit.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, queries, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    holding = Counter(t for _, c in counts for t in c)
    documents, length = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in holding.items()}
    result = []
    for item, text in queries:
        scored = []
        for doc_id, c in counts:
            n = sum(c.values())
            m = 75 + 25 * n * documents // length
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score:
                scored.append((-score, doc_id))
        result += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(result)


def found(docs, queries, **options):
    return sorted(map(tuple, lexical_search.search(docs, queries, **options).collect()))


def test_search_equals_brute_force(spark, monkeypatch):
    draw = random.Random(5)
    pool = [f"w{i}" for i in range(300)] + ["É", "ÑA", "ab_c", "日本", "x-y", "The"]
    rows = [(i, " ".join(draw.choices(pool, weights=[1 / (n + 1) for n in range(len(pool))], k=draw.randint(0, 120))))
            for i in range(900)]
    rows += [(2000 + i, "w250 copied text w299") for i in range(60)] + [(3000, None), (3001, ""), (3002, "... \x7f")]
    rows += [(3003, "w5 w7 " * 20_000), (1, "another row of an id w299")]
    queries = [(i, " ".join(draw.choices(pool, k=12))) for i in range(40)] + [
        (50, None), (51, "unknownword"), (52, "w299 w299 the"), (53, "W5"), (54, "w299 w299 the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as query", "2 as score")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    expected = brute_force(rows, queries, 20)
    assert found(docs.repartition(6), asked) == expected
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 200)  # several blocks of queries
    assert found(docs, asked, k=3) == brute_force(rows, queries, 3)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, None)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [r[:3] for r in found(docs, asked)] == [(1, 1, None)]
    assert found(docs.where("false"), asked) == found(docs.where("text is null"), asked) == found(docs, asked.where("false")) == []
