"""Filter effects against a plain replay of every order."""

import re
from collections import Counter
from itertools import permutations

from ecospark.llm.filter_audit import Node, add_row, audit_filters, bucket_of, failed_filters, find_or_add, first_rows, split_points
from texts import frame, odd_texts, prose


def plain_failures(rows):
    """Letters of the failed filters of (doc_id, text) rows, in order."""
    smallest = {}
    for doc_id, text in rows:
        smallest[text] = min(doc_id, smallest.get(text, doc_id))
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "".join(letter for letter, fails in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text),
            doc_id > smallest[text])) if fails)


def test_every_order_matches_a_replay(spark):
    texts = odd_texts() + [prose(1, 40), prose(2, 30_000), "SHOUTED WORDS " * 40, prose(9, 70) + " 5 % off", prose(8, 80)]
    docs = frame(spark, texts).drop("source").selectExpr("*", "if(doc_id % 3 = 0, null, string(doc_id % 3)) AS source")
    labels = spark.createDataFrame([(0, 1, 0), (3, 1, None), (3, 0, 0), (5, 0, 1), (6, 1, 1), (99, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = {0, 3, 6}, {5, 6}
    expected, shapley = {}, Counter()
    for i, fails in enumerate(plain_failures([(i, t or "") for i, t in enumerate(texts)])):
        part = str(i % 3) if i % 3 else ""
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                row = expected.setdefault((part, order, step), Counter())
                if letter in fails:
                    row["redundant" if gone else "removed"] += 1
                    row["good_lost"] += i in good and not gone
                    row["toxic_lost"] += i in toxic and not gone
                    row["unique_fails"] += len(fails) == 1
                    shapley[part, letter] += not gone
                    gone = True
                row["kept"] += not gone
    got = audit_filters(docs, labels).collect()
    assert {(r.part, r.filter_order, r.step) for r in got} == set(expected) and len(got) == len(expected) == 3 * 600
    for r in got:
        row = expected[r.part, r.filter_order, r.step] + Counter(shapley=shapley[r.part, r.filter_order[r.step - 1]])
        assert all(r[name] == row[name] for name in r.asDict() if name not in ("part", "filter_order", "step"))


def test_copies_meet_whatever_the_ranges(spark):
    start = prose(3, 60)
    texts = [start + str(i % 40) for i in range(400)] + ["", None, "x"] * 20
    docs = frame(spark, texts).repartition(7)
    got = {r.doc_id: r.fails for r in failed_filters(docs, "lang", {}, trie_bytes=3000, head_chars=20).collect()}
    assert sorted(got) == list(range(len(texts)))
    assert {i for i, fails in got.items() if fails == ""} == {*range(40), 400, 402}


def test_rows_without_or_with_the_same_id(spark):
    rows = [(5, "same"), (5, "same"), (7, "same"), (None, "same"), (2 ** 60 + 1, "other"), (2 ** 60, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'p' AS source")
    got = Counter((r.doc_id, r.fails) for r in failed_filters(docs, "source", {}).collect())
    assert got == {(5, ""): 2, (7, "E"): 1, (None, ""): 1, (2 ** 60, ""): 1, (2 ** 60 + 1, "E"): 1}
    assert audit_filters(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_trie_splits_edges_and_gives_texts_back():
    root, texts = Node(), ["team", "tea", "te", "ten", "", "toast", "tea"]
    for i, text in enumerate(texts):
        add_row(find_or_add(root, text), i, ("p", ""))
    assert sorted(first_rows(root)) == [(i, "p", "", text) for i, text in enumerate(texts[:-1])]


def test_ranges_share_out_common_starts():
    sample = [("license", 1)] * 60 + [(f"text {i}", 1) for i in range(40)]
    points = split_points(sample, 10)
    assert points == sorted(points) and len(points) == 9
    used = Counter(bucket_of("license" + str(i), points, 7) for i in range(1000))
    assert len(used) >= 5 and max(used.values()) < 300
    assert split_points([], 10) == []
