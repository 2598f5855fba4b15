"""Word-frequency scores against a plain version; the model against chance."""

import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd

from ecospark.llm import language_model
from ecospark.llm.language_model import AttentionModel, WordEncoder, count_words, cut, join_ranks, score_texts, train_model
from pyspark.sql import functions as F
from texts import frame, odd_texts, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_scores(spark):
    texts = [t for t in odd_texts() if len(t or "") < 100_000] + [prose(i, 150) for i in range(80)]
    words = [(t or "").encode().lower().split() + [None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    seen = Counter(w for ws, h in zip(words, held) if not h for w in ws)
    n, v = sum(seen.values()), len(seen)
    rows = score_texts(frame(spark, texts), PATH, common_words=40).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(ws), n)
        assert r.n_known == sum(seen[w] > 0 for w in ws)
        assert np.isclose(r.base_score, sum(np.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))
        assert r.score < 0


def test_context_beats_frequency_on_held_out_texts(spark):
    words = sorted({w.strip(".").lower() for w in prose(1, 60).split()})
    texts = [" ".join(words[(i * 7 + k) % len(words)] for k in range(200)) for i in range(100)]
    new = [r for r in score_texts(frame(spark, texts), PATH).collect() if r.held_out]
    assert len(new) > 10 and sum(r.score for r in new) > 0.7 * sum(r.base_score for r in new)


def test_words_of_few_documents_are_learnt_from_a_large_corpus(spark):
    order = [r.id for r in spark.range(2500).orderBy(F.xxhash64("id")).collect()]
    texts = dict.fromkeys(order, "the sun is up and we go out") | dict.fromkeys(order[-200:], "zebra quartz")
    new = [i for i in range(2500, 2600) if zlib.crc32(str(i).encode()) % 5 == 1][:2]
    texts |= dict(zip(new, ("zebra quartz", "violin marble")))
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), PATH).collect()}
    assert score[new[0]] > score[new[1]] + 3


def test_shares_train_one_model(spark):
    docs = frame(spark, ["one two three four five six seven eight nine ten " * 20] * 200)
    counts = count_words(docs, PATH)
    model = train_model(docs, counts, PATH, share=10_000, rounds=3)
    assert model.trained > 20
    counts = Counter({r.word: r.n for r in counts.where("subword").collect()})
    text = np.array([i for i, _ in counts.most_common()][:1] * 2)
    assert sum(counts.values()) == 200 * 200 and np.isfinite(model.scorer().log10([text])[0])
    seen = count_words(docs.limit(1), PATH)
    assert train_model(docs.limit(0), seen.limit(0), PATH).trained == 0


def test_no_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, None), (None, "a b"), (3, ""), (3, "")], "doc_id long, text string")
    assert sorted(r.n_tokens for r in score_texts(docs, PATH).collect()) == [1, 1, 1, 3]
    assert score_texts(docs.limit(0), PATH).count() == 0


def test_windows_score_each_token_once_and_sum_to_one():
    model = AttentionModel(Counter({i: 9 - i for i in range(6)}), 6, size=8, hidden=8, groups=2, members=3, step=4)
    r = np.random.default_rng(1)
    model.train(r.integers(0, 6, 500), steps=40)
    scorer = model.scorer()
    text = r.integers(0, 6, 23)
    together = scorer.log10([text, text[:0], text[:9]], chunk=2)
    assert np.allclose(together, [scorer.log10([t])[0] for t in (text, text[:0], text[:9])], atol=1e-5)
    for size in (0, 3, 4, 11):
        start = text[:size]
        ends = scorer.log10([np.append(start, i) for i in range(6)]) - scorer.log10([np.append(start, i) for i in range(6)])
        assert np.allclose(ends, 0)
        chances = [10 ** (a - b) for a, b in zip(_prefix(scorer, start, range(6)), [_open(scorer, start)] * 6)]
        assert np.isclose(sum(chances) + 10 ** (scorer.log10([start])[0] - _open(scorer, start)), 1, atol=1e-4)


def test_scores_match_a_token_by_token_version_in_two_softmaxes_a_chunk(monkeypatch):
    model = AttentionModel(Counter({i: 99 - i for i in range(40)}), 40, size=8, hidden=8, groups=12, members=3, step=4)
    r = np.random.default_rng(5)
    model.weights = (r.normal(size=len(model.weights)) * 0.5).astype(np.float32)
    p, text, share = model.named(model.weights), r.integers(0, 40, 30), language_model._log_share
    ranks = model.rank[text].astype(int).tolist()
    softmax = lambda z: np.exp(z) / np.exp(z).sum()
    expected = model.rare_log[text[np.array(ranks) == model.head]].sum()
    for i, goal in enumerate([*ranks, 0]):
        seen = np.array([0, *ranks])[max(0, i // 4 * 4 - 4):i + 1]
        x = p["embed"][seen]
        weight = softmax(x @ p["key"] @ (x[-1] @ p["query"]) / 4 + p["near"][:len(seen)][::-1])
        h = np.maximum(np.append(x[-1], weight @ x @ p["value"]) @ p["in"][:-1] + p["in"][-1], 0)
        group, member = divmod(goal, 3)
        expected += np.log10(softmax(np.append(h, 1) @ p["group"])[group])
        if group < 12:
            expected += np.log10(softmax(np.append(h, 1) @ p["member"][group])[member])
    calls = []
    monkeypatch.setattr(language_model, "_log_share", lambda *a: calls.append(a) or share(*a))
    assert np.isclose(model.scorer().log10([text])[0], expected, rtol=1e-4)
    assert len(calls) == 2


def test_gradient_is_the_slope_of_the_loss():
    model = AttentionModel(Counter({i: 9 - i for i in range(8)}), 8, size=8, hidden=8, groups=2, members=3, step=4)
    r = np.random.default_rng(3)
    model.weights = r.normal(size=len(model.weights)) * 0.5
    ids = r.integers(0, model.head + 1, 17)
    x, y = ids[:-1], ids[5:]
    slope = np.zeros_like(model.weights)
    windows = np.stack([x[at:at + 8] for at in (0, 4, 8)])
    model._gradient(model.named(model.weights), model.named(slope), windows, ids[5:])
    for at in r.permutation(len(slope))[:150]:
        losses = []
        for step in (-0.01, 0.01):
            model.weights[at] += step
            losses.append(-np.log(10) * model.scorer()._chunk(x, y).mean(dtype=np.float64))
            model.weights[at] -= step
        assert np.isclose((losses[1] - losses[0]) / 0.02, slope[at], atol=1e-3)


def test_many_words_take_one_call_of_the_tokenizer():
    encoder, calls = WordEncoder(PATH), []

    class Counted:
        def __getattr__(self, name):
            calls.append(name)
            return getattr(encoding, name)

    encoding, encoder.encoding = encoder.encoding, Counted()
    words = [w.encode() for w in ("it's", "--a1b2", "''s", "été", "日本語", "x" * 3000, "\0", *prose(2, 50).split())]
    for extra, n_calls in ([], 1), (["a\u2003".encode(), "\u2003b".encode()], 1 + len(words) + 2):
        calls.clear()
        ids, ends = encoder.encode(words + extra)
        assert len(calls) <= n_calls
        assert [np.frombuffer(w, np.int64).tolist() for w in cut(ids, ends)] == [encoding.encode_ordinary(" " + w.decode()) for w in words + extra]
    assert [len(part) for part in encoder.encode([])] == [0, 0]


def test_memory_for_runs_does_not_grow_with_the_batch():
    encoder = WordEncoder(PATH)
    rank = np.arange(encoder.n_vocab + 1, dtype=np.uint16)
    texts = [prose(i, 150) for i in range(40)] + [None, ""]
    expected = [i for t in texts for w in (t or "").lower().split() for i in encoder.encoding.encode_ordinary(" " + w)]
    peaks = []
    for times in (10, 100):
        batch, size, n_runs, first = pd.DataFrame({"text": texts * times}), 0, 0, b""
        tracemalloc.start()
        for frame_ in join_ranks(iter([batch]), encoder, rank, 1024):
            size += sum(map(len, frame_["ranks"]))
            n_runs += len(frame_)
            first = first or b"".join(frame_["ranks"])
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert size == 2 * times * (len(expected) + len(texts)) and n_runs == -(-size // 2048)
        ranks = np.frombuffer(first, np.uint16)
        assert ranks[ranks < encoder.n_vocab].tolist()[:len(expected)] == expected[:len(ranks)]
    assert peaks[1] < 1.5 * peaks[0]


def _open(scorer, text):
    """log10 probability that a text starts with ``text``, however it goes on."""
    blank = scorer.log10([text])[0]
    return blank - _end(scorer, text)


def _prefix(scorer, text, ids):
    return [_open(scorer, np.append(text, i)) for i in ids]


def _end(scorer, text):
    """log10 probability that ``text`` ends where it does."""
    n = len(text)
    st = scorer.step
    x = np.full((n // st + 2) * st + st, scorer.head + 1, np.int32)
    y = np.full(len(x) - st, -1, np.int32)
    x[st] = 0
    x[st + 1:st + 1 + n] = scorer.rank[text]
    y[n] = 0
    return scorer._chunk(x, y).sum()
