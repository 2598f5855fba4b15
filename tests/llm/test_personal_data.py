"""Spans of personal data against plain regular expressions. All of it is made up for the tests."""

import hashlib
import re

from pyspark.sql import functions as F

from ecospark.llm.personal_data import (KINDS, PRIOR, estimate_reliabilities, find_personal_data, redact,
                                        train_span_classifier)
from texts import frame, odd_texts, prose

TEXTS = [
    "Write to jo.do+x@mail.example.com, a@b@c.de or x@y..z and bad@host now a@b.c_x@d.e",
    "Hosts 10.0.0.1 and 256.1.1.1, 1.2.3.4.5.6.7.8, 0001.2.3.4 and 1.2.3",
    "Card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111, 12 34 and 99999999999999999999",
    "Call +1 (555) 010-9999 or +44 20 7946 0958. Not +1 23 or +(12) 345 678 90; +1.2.3.4.5.6.7.8.9",
    "é\U0001f600 ünï +49 30 901820 und é@x.yz, müller@post.example.de.", "9" * 5000 + " " + "a" * 5000 + "@", "%@%.%",
]


def plain(text):
    def luhn(digits):
        ds = [int(d) for d in reversed(digits)]
        return sum(ds[::2] + [2 * d - 9 * (d > 4) for d in ds[1::2]]) % 10 == 0

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+".replace(r"[\x20-]", "[ -]"), "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return [f"{k}:{m.start()}:{m.end()}" for k in KINDS for m in re.finditer(patterns[k], text or "") if valid(k, m[0])]


def test_strict_spans(spark):
    texts = [t for t in odd_texts() if len(t or "") < 100_000] + TEXTS + [" ".join(TEXTS) * 20]
    docs = frame(spark, texts)
    for r in find_personal_data(docs, train_span_classifier(docs)).collect():
        expected = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), texts[r.doc_id]
        assert [r[f"n_{k}"] for k in KINDS] == [sum(e.startswith(k) for e in expected) for k in KINDS]
        assert set(expected) <= set(r.spans.split(",")) | {""}


def test_votes_add_what_patterns_miss(spark):
    texts = [f"{prose(i, 30)} Contact jo{i}@mail{i}.example.com or call +1 555 010 {1000 + i}." for i in range(60)]
    hidden = [f"Please write an e-mail to jane{i} (at) example (dot) com today" for i in range(30)]
    docs = frame(spark, [*texts, prose(99, 50), *hidden])
    rows = {r.doc_id: r for r in find_personal_data(docs, train_span_classifier(docs)).collect()}
    assert rows[60].spans == ""
    for i, text in enumerate(hidden, 61):
        assert rows[i].n_email == 0 and rows[i].spans == f"email:{text.index('jane')}:{text.index(' today')}"


def test_reliabilities_follow_the_votes(spark):
    counts = [([1, 1, 1], 400.0), ([1, 1, 0], 100.0), ([0, 0, 0], 400.0), ([0, 1, 0], 100.0)]
    rows = spark.createDataFrame([(counts,)], "p array<struct<votes:array<int>,n:double>>")
    m = rows.select(estimate_reliabilities(F.col("p")).alias("m")).first()["m"]
    assert m["hits"][0] > 0.9 and m["slips"][0] < 0.1 and 0.4 < m["share"] < 0.6
    m = rows.select(estimate_reliabilities(F.filter("p", lambda _: F.lit(False))).alias("m")).first()["m"]
    assert [round(h, 6) for h in m["hits"]] == list(PRIOR["hits"])


def test_redaction_keeps_everything_else(spark):
    docs = frame(spark, ["é Mail a@b.cd and +1 555 010 9999, bye", None, "", "clean"])
    clean = redact(docs, train_span_classifier(docs))
    assert clean.schema.names == docs.schema.names
    assert [r.text for r in clean.orderBy("doc_id").collect()] == ["é Mail [EMAIL] and [PHONE], bye", None, "", "clean"]
    assert redact(docs.limit(0), {"": 0.0}).count() == 0


def test_long_mail_log(spark):
    """A made-up log of 20,000 addresses in one text: each is found and redacted."""
    text = "\n".join(f"é from user{i}@mail.example.com" for i in range(20_000))
    docs, odds = frame(spark, [text]), {"": 0.0}
    found = find_personal_data(docs, odds).first()
    assert found.n_email == 20_000 and found.base_sha256 == hashlib.sha256(",".join(plain(text)).encode()).hexdigest()
    assert redact(docs, odds).first().text == re.sub(r"user\S+", "[EMAIL]", text)
