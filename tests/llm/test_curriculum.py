"""The mix of sources against sharing out step by step."""

from collections import Counter, defaultdict

import pytest

from ecospark.llm.curriculum import SCHEDULE, mix, training_order
from texts import frame, odd_texts, prose


def shared_out(sizes, weights, total, most=2):
    """Targets by dealing ``total``, and again what limits cut off."""
    targets, left = dict.fromkeys(sizes, 0.0), total
    while left > 1e-9:
        free = [s for s in sizes if targets[s] < most * sizes[s] - 1e-9]
        if not free:
            break
        weight = sum(weights[s] for s in free)
        for s in free:
            targets[s] += left * weights[s] / weight
        left = sum(max(0.0, targets[s] - most * sizes[s]) for s in free)
        targets = {s: min(t, most * sizes[s]) for s, t in targets.items()}
    return targets


def documents(spark, n=300):
    rows = [(i, prose(i, 5 + i * 7 % 90), ("b", None, "a", "", "ä", "Z", "b")[i % 7]) for i in range(n)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("share", [0.4, 1.5, 1.95])
def test_targets_and_takes(spark, share):
    rows, docs = documents(spark)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    order = ["", "Z", "a", "b", "ä", None]
    targets = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, share * sum(sizes.values()))
    got, taken = mix(docs, share=share, slices=8).collect(), Counter()
    assert len(got) == len(rows)
    for r in got:
        _, text, source = rows[r.doc_id]
        assert r.size == len(text.split()) and r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 2 * r.size and (r.taken > 0) == bool(r.positions)
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)


def test_positions_follow_the_schedule(spark):
    rows, docs = documents(spark, 700)
    words, half = defaultdict(int), defaultdict(int)
    for r in mix(docs.where("source IN ('a', 'b')"), schedule=[(3.0, 1.0), (1.0, 3.0)], share=0.9).collect():
        for position in r.positions:
            assert 0 <= position < 1
            words[rows[r.doc_id][2]] += r.size
            half[rows[r.doc_id][2]] += r.size * (position < 0.5)
    # A weight that falls from 3 to 1 has given 5/8 of its words half-way.
    assert half["a"] / words["a"] == pytest.approx(5 / 8, abs=0.03)
    assert half["b"] / words["b"] == pytest.approx(3 / 8, abs=0.03)


def test_order_and_reruns(spark):
    _, docs = documents(spark)
    first = training_order(mix(docs)).collect()
    assert first == training_order(mix(docs.repartition(5))).collect()
    assert [r.position for r in first] == sorted(r.position for r in first)
    assert mix(docs, seed=1).select("doc_id", "taken").exceptAll(mix(docs).select("doc_id", "taken")).count() > 0


def test_odd_rows(spark):
    docs = frame(spark, odd_texts())
    docs = docs.unionAll(docs.where("doc_id = 5")).unionAll(docs.where("doc_id = 6").selectExpr("null AS doc_id", *docs.columns[1:]))
    got = mix(docs, schedule=SCHEDULE).collect()
    assert len(got) == len(odd_texts()) + 2
    assert sum(r.taken for r in got) == pytest.approx(1.5 * sum(r["size"] for r in got), abs=1)
    assert all(r.taken == 0 for r in got if r["size"] == 0)
    assert mix(docs.limit(0)).count() == 0
    empty = mix(docs.where("doc_id < 2")).collect()
    assert [(r.target, r.taken) for r in empty] == [(0.0, 0)] * 2
