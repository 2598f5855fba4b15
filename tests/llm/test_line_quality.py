"""Quality counts against regular expressions, decoding against enumeration."""

import itertools
import re
from collections import Counter

import numpy as np

from ecospark.llm import line_quality as lq
from texts import frame, odd_texts, prose


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside), failed


def junk(seed):
    return " ".join(w + "###" for w in prose(seed, 60).split())


def test_counts_and_verdict(spark):
    texts = odd_texts() + [prose(9, 200) + "\n" + prose(9, 40), junk(5)]
    docs = frame(spark, texts)
    prior = (lq.PRIOR_WEIGHTS, lq.PRIOR_STEPS)
    rows = docs.select("doc_id", lq.line_quality(docs["text"], prior).alias("q")).select("doc_id", "q.*").collect()
    assert {r.doc_id: tuple(r)[1:7] for r in rows} == {i: plain_counts(t) for i, t in enumerate(texts)}
    kept = {r.doc_id for r in rows if r.kept}
    assert {5, 6, 14} <= kept and not kept & {0, 1, 2, 3, 4, 13, len(texts) - 1}


def test_viterbi_finds_the_best_labelling():
    r = np.random.default_rng(1)
    for _ in range(50):
        scores, steps = r.normal(size=6), r.normal(size=(2, 2))
        value = lambda y: sum(s for s, b in zip(scores, y) if b) + sum(steps[a, b] for a, b in itertools.pairwise(y))
        best = max(itertools.product((0, 1), repeat=6), key=value)
        assert lq.viterbi(scores, steps).astype(int).tolist() == list(best)


def test_training_tells_held_out_junk_from_prose(spark):
    texts = [junk(i) if i % 2 else prose(i, 60) for i in range(80)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(40)] + [(41, None, 1), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    assert sorted(r.doc_id for r in lq.keep_content(docs, labels).collect()) == list(range(0, 80, 2))
    assert lq.keep_content(docs, labels).columns == docs.columns
    weights, _ = lq.fit_line_field(docs, labels.limit(0))
    assert weights.tolist() == lq.PRIOR_WEIGHTS.tolist()
    assert lq.keep_content(docs.limit(0), labels).count() == 0


def test_likelihood_slope_raises_the_likelihood():
    x = [np.array([[1, .9, 0, 0, 0, 0, 0, 0], [1, .1, 0, 0, 0, 0, 0, 0]], float), np.array([[1, 0, 0, 0, 0, 0, 0, 0]], float)] * 5
    weights, steps = lq.train_field(x, [True, False] * 5, rounds=300)
    assert lq.viterbi(x[0] @ weights, steps).all() and not lq.viterbi(x[1] @ weights, steps).any()
