"""Phrase mining against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from venuekit.llm import collocations


def brute_force(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        found = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        inside = Counter()
        for phrase, n in found.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    inside[phrase[i:i + size]] = max(inside[phrase[i:i + size]], n)
        scored = []
        for phrase, a in found.items():
            if 100 * inside[phrase] >= 80 * a:
                continue
            score, _, left, right = min(
                (2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def mined(docs, **options):
    return sorted(map(tuple, collocations.collocations(docs, **options).collect()))


def test_phrases_equal_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    pool = ["New", "york", "é", "ÉA", "c d", "a-b", "of", "the", "x1", "日本", "und\x1cer", "(q)"]
    rows = [(draw.choice(["en", "en", "en", "de", None]),
             "".join(draw.choice(pool) + draw.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "  "])
                     for _ in range(draw.randint(0, 80)))) for _ in range(400)]
    rows += [("en", "one two three four five " * 40), ("fr", None), ("fr", ""), ("en", "zz " * 500), ("de", " \t. ")]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as key", "2 as n", "3 as rank")
    expected = brute_force(rows, 5, 60)
    assert len({row[0] for row in expected}) == 3
    assert mined(docs.repartition(5), least=5, top=60) == expected
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 40)  # several tries for each level
    assert mined(docs, least=5, top=60) == expected


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert mined(docs) == [] and mined(docs.where("false")) == []


def test_trie_finds_exactly_its_phrases():
    draw = np.random.default_rng(1)
    phrases = np.unique(draw.integers(0, 40, (20_000, 3)) ** 2 % 5000, axis=0).astype(np.int64)
    trie = collocations.PhraseTrie(phrases, np.arange(len(phrases)))
    text = draw.integers(0, 40, 50_000) ** 2 % 5000
    piece = np.arange(len(text)) // 17
    at, state = trie.matches(text, piece)
    held = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    expected = [(i, held[tuple(text[i:i + 3])]) for i in range(len(text) - 3)
                if piece[i] == piece[i + 3] and tuple(text[i:i + 3]) in held]
    assert len(expected) > 1000
    assert list(zip(at.tolist(), trie.ids[state].tolist())) == expected


def test_phrases_are_fetched_as_numbers(spark):
    rows = spark.createDataFrame([(7, [1, -2]), (8, [3, 4])], "id long, keys array<long>")
    keys, ids = collocations.phrase_keys(rows, 2)
    assert keys.dtype == ids.dtype == "int64"
    assert dict(zip(ids.tolist(), keys.tolist())) == {7: [1, -2], 8: [3, 4]}
    assert collocations.phrase_keys(rows.where("false"), 2)[0].shape == (0, 2)
