"""Toxicity, line quality, quality rules and license scan on small built rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuekit.llm import labelled, licenses, quality_model, quality_rules, toxicity
from venuekit.llm.license_rules import signature_rules

ODD_TEXTS = [None, "", " \n\t ", "word", "é" * 5000, "a b " * 3000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def labelled_rows(spark):
    """Made-up prose; every fourth text has insults made up for the test, every
    fifth is a line of symbols."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(400):
        text = draw.choices(words, k=60)
        if i % 4 == 0:
            text[10:10] = [draw.choice(["zoggish", "zoggery", "grubfoot"]) for _ in range(3)]
        line = " ".join(text)
        rows.append((i, line + "\n" + " ".join(f"{w}###" for w in text) if i % 5 == 0 else line, int(i % 4 == 0),
                     int(i % 5 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity_on_held_out_rows(spark, labelled_rows):
    model = toxicity.fit(labelled_rows.where("doc_id < 200"))
    scored = labelled_rows.where("doc_id >= 200").withColumn("score", toxicity.score(F.col("text"), model))
    wrong = scored.where((F.col("score") >= 0.7).cast("int") != F.col("toxic")).count()
    assert wrong <= 4
    odd = documents(spark, ODD_TEXTS).select(toxicity.score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)


def test_passages_are_the_maximal_segments():
    found = toxicity.maximal_segments([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])
    assert [(p.first, p.last, p.score) for p in found] == [(0, 0, 4.0), (2, 2, 3.0), (4, 10, 7.0)]
    assert toxicity.maximal_segments([-1.0]) == []


def best_segments(scores, first=0):
    """The best segment, then those to its left and right, by trying all."""
    tried = [(sum(scores[i:j]), -i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    total, i, j = max(tried, default=(0, 0, 0))
    if total <= 0:
        return []
    return best_segments(scores[:-i], first) + [(first - i, first + j - 1)] + best_segments(scores[j:], first + j)


def test_maximal_segments_equal_brute_force():
    draw = np.random.default_rng(8)
    for _ in range(200):
        scores = draw.normal(-0.2, 1, draw.integers(0, 25)).tolist()
        assert [p[:2] for p in toxicity.maximal_segments(scores)] == best_segments(scores)


def test_words_that_only_toxic_texts_have_are_significant(spark):
    rows = [(f"word{i % 50} plain text {'vile' if i % 10 == 0 else 'nice'}{'abcdefg'[i % 7]} {i % 13}", int(i % 10 == 0))
            for i in range(600)]
    tokens = toxicity.token_scores(spark.createDataFrame(rows, "text string, toxic int"), "toxic")
    assert tokens["vile-"][0] > 4 and tokens["nice-"][0] < -4 and "plain" not in tokens


def test_chance_fits_an_extreme_value_distribution():
    draw = np.random.default_rng(9)
    words = draw.integers(5, 3000, 20_000)
    chance = toxicity.fit_chance(draw.gumbel(0.5 + 0.8 * np.log1p(words), 1.5), words)
    assert abs(chance.growth - 0.8) < 0.1 and abs(chance.scale - 1.5) < 0.2
    assert abs(chance.base + chance.growth * 6 - 5.3) < 0.3


def test_toxicity_without_labels(spark, labelled_rows):
    model = toxicity.fit(labelled_rows.where("false"))
    assert 0 <= model.probability("any text") <= 1


def test_line_quality_on_held_out_rows(spark, labelled_rows):
    model = quality_model.fit(labelled_rows.where("doc_id < 200"))
    scored = labelled_rows.where("doc_id >= 200").withColumn("score", quality_model.score(F.col("text"), model))
    assert scored.where((F.col("score") >= 0.3).cast("int") != F.col("quality")).count() <= 4
    odd = documents(spark, ODD_TEXTS).select(quality_model.score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)


def test_labelled_sample_is_bounded_and_has_one_of_each_family(spark):
    docs = spark.createDataFrame([(i, "the same words again", "x") for i in range(9)] + [(9, None, "x")],
                                 "doc_id long, text string, label string")
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    rows = labelled.labelled_sample(docs, labels, "toxic", F.lit(True), 100).collect()
    assert [r.doc_id for r in rows] == [0]


def test_rules_match_a_plain_count(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["a", "b", "c#", "dd", "e\n"], k=draw.randint(0, 80))) for _ in range(60)] + ODD_TEXTS
    rows = quality_rules.judge(documents(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)} if len(
            words) < 1000 else set(range(len(words)))
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert row.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.base_failed and row.kept)


def test_license_scan(spark):
    cases = {
        "Released under the MIT License.": (1, 3, "mit", "mit"),
        "licensed under the GNU Lesser General Public License": (1, 5, "gpl", "gpl,lgpl"),
        "SPDX-License-Identifier: BSD-3-Clause": (0, None, "", "bsd-3-clause"),
        "MIT, license! the Apache\nLicense": (2, 0, "apache,mit", "apache,mit"),
        "no terms here": (0, None, "", ""),
    }
    docs = documents(spark, [*cases, *ODD_TEXTS])
    for name in ("value", "words", "ends", "base", "active", "found", "row"):
        docs = docs.withColumn(name, F.lit("own"))
    rows = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert {(r.value, r.words, r.ends, r.base, r.active, r.found, r.row) for r in rows} == {("own",) * 7}
    for row, (n, first, base, labels) in zip(rows, cases.values()):
        assert (row.n_base, row.first_word, row.base_labels, row.labels) == (n, first, base, labels), row
    assert [r.n_words for r in rows[len(cases):]] == [0, 0, 0, 1, 1, 6000]
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_rules_leave_the_documents_columns_alone(spark):
    docs = documents(spark, ["one two three"])
    for name in ("value", "words", "lines", "windows", "ordered", "starts", "row"):
        docs = docs.withColumn(name, F.lit("own"))
    row = quality_rules.judge(docs).first()
    assert {row.value, row.words, row.lines, row.windows, row.ordered, row.starts, row.row} == {"own"}
    assert row.n_words == 3


def examples(parsed):
    """Texts for a parsed pattern that take each of its alternatives at least once."""
    parts = []
    for kind, held in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            parts.append([chr(held)])
        elif kind == "IN":
            parts.append([chr(x if str(k) == "LITERAL" else x[0]) if str(k) != "CATEGORY" else " " for k, x in held])
        elif kind == "BRANCH":
            parts.append([text for branch in held[1] for text in examples(branch)])
        elif kind == "SUBPATTERN":
            parts.append(examples(held[-1]))
        elif kind == "MAX_REPEAT":
            parts.append(examples(held[2]) + [""] * (held[0] == 0))
        else:
            assert kind in ("AT", "ASSERT_NOT"), kind
    return ["".join(part[i % len(part)] for part in parts) for i in range(max(map(len, parts), default=1))]


def test_every_license_rule_applies_to_a_text_with_nothing_else(spark):
    cases = [(text, rule) for rule in signature_rules() for text in examples(re._parser.parse(rule.pattern))
             if re.search(rule.pattern, text)]
    assert {rule.pattern for _, rule in cases} == {rule.pattern for rule in signature_rules()}
    rows = licenses.scan_licenses(documents(spark, [text for text, _ in cases])).orderBy("doc_id").collect()
    # a stronger or longer reference may stand for the rule's own
    assert [(text, rule.label) for (text, rule), row in zip(cases, rows) if row.score < rule.confidence] == []


def test_license_references_without_the_word_license(spark):
    cases = {
        "Released under the GNU GPL v3": "gpl-3.0",
        "distributed under the Mozilla Public terms": "mpl",
        "available under Creative Commons Attribution 4.0": "cc-by",
        "provided under Expat": "mit",
        "https://creativecommons.org/licenses/by/4.0": "cc-by",
        "https://creativecommons.org/publicdomain/zero/1.0": "cc0-1.0",
        "http://www.boost.org/LICENSE_1_0.txt": "bsl-1.0",
        "https://docs.python.org/3/license.html": "psf-2.0",
    }
    rows = licenses.scan_licenses(documents(spark, [*cases])).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == [*cases.values()]


def test_license_titles_give_the_version_that_they_name(spark):
    cases = {
        "Mozilla Public License Version 1.1": "mpl-1.1",
        "Mozilla Public License, v. 2.0": "mpl-2.0",
        "the Mozilla Public License": "mpl",
        "Eclipse Public License - v 1.0": "epl-1.0",
        "Eclipse Public License v1.0": "epl-1.0",
        "Eclipse Public License 2.0": "epl-2.0",
        "Artistic License 1.0": "artistic-1.0",
        "Artistic License 2.0": "artistic-2.0",
        "Apache License, Version 2.0": "apache,apache-2.0",
        "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "Apache Software License, version 1.1": "apache-1.1",
        "Apache 2.0 license": "apache-2.0",
        "GNU General Public License v2": "gpl,gpl-2.0",
        "GNU General Public License, version 3": "gpl,gpl-3.0",
        "GNU Lesser General Public License version 2.1": "gpl,lgpl-2.1",
        "GNU Lesser General Public License v3.0": "gpl,lgpl-3.0",
        "European Union Public Licence v1.1": "eupl-1.1",
        "Common Development and Distribution License (version 1.1)": "cddl-1.1",
        "PHP License v3.01": "php-3.01",
        "the PHP license, 2012": "php",
    }
    rows = licenses.scan_licenses(documents(spark, [*cases])).orderBy("doc_id").collect()
    assert {row.text: row.labels for row in rows} == cases
