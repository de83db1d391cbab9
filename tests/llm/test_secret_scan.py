"""Secret rules against their patterns, and the network on findings that it
wasn't trained on. All credentials here are made up for the tests."""

import random
import string

from pyspark.sql import functions as F

from venuekit.llm import secret_scan

DRAW = random.Random(2)


def made_up(letters, size):
    return "".join(DRAW.choices(letters, k=size))


def test_rules():
    text = """Token = "abcd1234" secret:short api-key=abcdefgh1 apikey='x.y/z+w=-_1' AKIA12345678 é AKIAABCDEFGHIJKL00 """
    text += "ſecret=abcdefgh1 " + "0a" * 16 + "g" + "0a" * 15 + " password: passwd=abcdefgh"
    found = [(f.kind, text[f.start:f.end], text[f.first:f.last]) for f in secret_scan.rule_findings(text)]
    assert found == [
        ("assign", 'Token = "abcd1234', "abcd1234"), ("assign", "apikey='x.y/z+w=-_1", "x.y/z+w=-_1"),
        ("access", "AKIAABCDEFGHIJKL00", "AKIAABCDEFGHIJKL00"), ("hex", "0a" * 16, "0a" * 16),
        ("assign", "password: passwd=abcdefgh", "passwd=abcdefgh"),
    ]


def test_network_finds_secrets_that_no_rule_describes(spark):
    words = ["plain", "words", "stand", "here", "internationalization", "1234567890123456", "some-very-long-file-name"]
    rows = []
    for i in range(3000):
        text = DRAW.choices(words, k=30)
        if i % 3 == 0:
            text.insert(9, f"password={made_up(string.ascii_letters + string.digits, 24)}")
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = secret_scan.fit(secret_scan.labelled_findings(docs))
    secret = made_up(string.ascii_letters + string.digits, 24)
    texts = [f"here é stands {secret} plain", " ".join(words), None, "", f"password={secret}"]
    tested = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[(s.kind, s.start, s.end) for s in row.found] for row in tested.select(
        "doc_id", secret_scan.scan(F.col("text"), model).alias("found")).orderBy("doc_id").collect()]
    assert found == [[("model", 14, 38)], [], [], [], [("assign", 0, 33)]]


def test_no_labelled_findings(spark):
    docs = spark.createDataFrame([(1, "password=abcdefgh1")], "doc_id long, text string")
    for rows in (docs, docs.where("false")):
        model = secret_scan.fit(secret_scan.labelled_findings(rows))
        assert docs.select(F.size(secret_scan.scan(F.col("text"), model))).first()[0] == 1


def test_every_finding_is_learnt(spark, monkeypatch):
    docs = spark.range(24_000).selectExpr("id as doc_id", "concat('password=', sha2(cast(id as string), 256)) as text")
    assert secret_scan.labelled_findings(docs).count() == 24_000
    # several small shares, and a label with fewer findings than there are shares
    monkeypatch.setattr(secret_scan, "SHARE", 200)
    monkeypatch.setattr(secret_scan, "STEPS", 20)
    letters = string.ascii_letters + string.digits
    rows = [("password=", made_up(letters, 24), "", 1) for _ in range(1000)]
    rows += [("", f"{word}{'-' * k}file-name", "", 0) for word in ("plain-words-", "other-") for k in (0, 2)]
    model = secret_scan.fit(spark.createDataFrame(rows, "before string, secret string, after string, label int"))
    secret, plain = (model.probabilities([secret_scan.Window("", text, "")])[0] for text in (
        made_up(letters, 24), "plain-words---file-name"))
    assert secret >= model.thresholds["mixed"] > plain
