"""Text scores of a small causal self-attention model, beside word frequencies.

The model is trained in numpy on the subwords of all training texts: in each
round every share of them trains a copy, and the copies are averaged. Texts are scored in overlapping
windows: each window brings the tokens before it as context and scores its own
tokens once, many windows in one batch of masked attention.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Collection, Iterator
from copy import deepcopy
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import tiktoken
import xxhash
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecospark.llm.common import PATTERN, table, tokenizer_path
from ecospark.session import cut_lineage

END_WORD = b"\n"  # never a word, as words hold no white space
SCORED = ("doc_id long, n_tokens long, n_common long, common_sum double, score double, rare array<long>")


class WordEncoder:
    """Subword ids of words, by the merge ranks in the file at ``path``."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.n_vocab = self.encoding.n_vocab
        self.n_bytes = np.zeros(self.n_vocab, np.int64)
        self.n_bytes[list(ranks.values())] = [*map(len, ranks)]

    def encode(self, words: Collection[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, each with a space before it, and where those of each word end."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text = (b" " + b" ".join(words)).decode()
        if len(text.split()) == len(words):
            # No subword reaches over a space, so one call gives the same ids as a call for each word.
            ids = self.encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            return ids, np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1
        # White space beyond ASCII within a word could join the space after it.
        found = [self.encoding.encode_ordinary(" " + word.decode()) for word in words]
        return np.array([*chain.from_iterable(found)], np.int64), np.cumsum([*map(len, found)])


def cut(values: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """The bytes of ``values`` up to each of ``ends`` in turn."""
    data, at = values.tobytes(), 0
    for end in (ends * values.itemsize).tolist():
        yield data[at:end]
        at = end


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text`` with A-Z lower-cased; they end at ASCII white space."""
    return (text or "").encode().lower().split()


def word_hash(word: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(word), "big", signed=True)


class AttentionModel:
    """One causal attention layer over ``step`` to twice as many tokens and a two-step softmax.

    Frequent subwords are known by rank: ``groups`` groups of ``members`` each,
    a last group for all rarer ones and one rank for the end of a text. The
    output first predicts the group, then the member; members of the last group
    follow their training frequency.
    """

    def __init__(self, counts: Counter, n_ids: int, size: int = 16, hidden: int = 32, groups: int = 32, members: int = 32,
                 step: int = 16, seed: int = 1) -> None:
        r = np.random.default_rng(seed)
        self.size, self.groups, self.members, self.context, self.step = size, groups, members, step, step
        self.head = groups * members
        order = [-1] + [i for i, _ in sorted(counts.items(), key=lambda c: (-c[1], c[0]))]
        self.rank = np.full(n_ids + 1, self.head, np.uint16)  # at n_ids, and -1: the end
        self.rank[order[:self.head]] = np.arange(len(order[:self.head]))
        rare = np.array([counts[i] + 0.5 if self.rank[i] == self.head else 0 for i in range(n_ids)])
        self.rare_log = np.log10(np.where(rare > 0, rare, 1) / max(rare.sum(), 1)).astype(np.float32)
        w = lambda *shape: r.normal(size=shape) / np.sqrt(shape[-2])
        with_bias = lambda z: np.concatenate([z, np.zeros_like(z[..., :1, :])], -2)
        start = {"embed": w(self.head + 2, size) * 2, "query": w(size, 16), "key": w(size, 16), "value": w(size, size), "near": np.zeros(2 * step),
                 "in": with_bias(w(2 * size, hidden)), "group": with_bias(w(hidden, groups + 1) * 0.3), "member": with_bias(w(groups, hidden, members) * 0.3)}
        self.shapes = {name: value.shape for name, value in start.items()}
        self.weights = np.concatenate([value.ravel() for value in start.values()]).astype(np.float32)
        self.moment, self.square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        self.trained = 0.0  # steps
        i, j = np.arange(step)[:, None] + step, np.arange(2 * step)[None]
        self.distance, self.earlier = np.clip(i - j, 0, None), (j <= i).astype(np.float32)

    def named(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """The parts of ``flat``, which is laid out like the weights, by name."""
        ends = np.cumsum([np.prod(shape) for shape in self.shapes.values()])
        return {name: part.reshape(shape) for (name, shape), part in zip(self.shapes.items(), np.split(flat, ends[:-1]))}

    def state(self) -> np.ndarray:
        """All that training changes, as one row of numbers."""
        return np.concatenate([self.weights, self.moment, self.square, [self.trained]])

    def restore(self, state: np.ndarray) -> None:
        self.weights, self.moment, self.square = np.split(state[:-1].astype(np.float32), 3)
        self.trained = float(state[-1])

    def train(self, ids: np.ndarray, steps: int = 1200, batch: int = 96, rate: float = 0.015, seed: int = 2, part: int = 0, parts: int = 1) -> int:
        """Adam with each of ``ids`` as a goal once, in windows in random order;
        ``ids`` is a run of ranks in which texts are joined by their ends. Windows
        may reach into the text before. A short run is gone through again until
        ``steps`` are done, four times at most, lest it be learnt by heart. Of
        ``parts`` equal parts of this, only ``part`` is done. Returns its number of steps."""
        r, width = np.random.default_rng(seed), self.context + self.step
        if len(ids) < self.step:
            return 0
        starts = np.minimum(np.arange(0, len(ids), self.step), len(ids) - self.step)
        passes = min(4, max(1, -(-steps * batch // len(starts))))
        order = np.concatenate([r.permutation(starts) for _ in range(passes)])
        ids = np.concatenate([np.zeros(self.context + 1, ids.dtype), ids])
        order = order[len(order) * part // parts:len(order) * (part + 1) // parts]
        gradient = np.zeros_like(self.weights)
        p, grad, spare = self.named(self.weights), self.named(gradient), np.empty_like(gradient)
        todo = -(-len(order) // batch)
        for done in range(todo):
            seen = ids[order[done * batch:(done + 1) * batch, None] + np.arange(width + 1)]
            self._gradient(p, grad, seen[:, :-1], seen[:, self.context + 1:].ravel())
            self.trained += 1
            t = self.trained
            now = rate * min(1, t / 50) * (1 - 0.95 * (part + done / todo) / parts)
            self.moment *= 0.9
            self.moment += np.multiply(gradient, 0.1, out=spare)
            self.square *= 0.99
            gradient *= gradient
            self.square += np.multiply(gradient, 0.01, out=spare)
            np.sqrt(self.square, out=spare)
            spare *= 1 / np.sqrt(1 - 0.99 ** t)
            spare += 1e-8
            np.divide(self.moment, spare, out=spare)
            spare *= now / (1 - 0.9 ** t)
            self.weights -= spare
        return todo

    def _gradient(self, p: dict[str, np.ndarray], grad: dict[str, np.ndarray], x_ids: np.ndarray, y: np.ndarray) -> None:
        """Set ``grad`` to the slope of the mean loss at the goals ``y``, the ranks
        that follow the last ``step`` of each window of ``x_ids``."""
        # Where rows get numbers of their own, arrays have a column per token, as numpy is slow on many short rows.
        st, size, heads, n, wide = self.step, self.size, p["query"].shape[1], len(y), x_ids.size
        by_window = lambda z: z.reshape(len(z), len(x_ids), -1).transpose(1, 0, 2)
        # Forwards: attention, a hidden layer, then the goals in the order of their groups.
        x = p["embed"].take(x_ids.ravel(), 0)
        here = x.reshape(len(x_ids), -1, size)[:, self.context:].reshape(n, size)
        to_query, to_past = p["query"] * np.float32(heads ** -0.5), np.hstack([p["key"], p["value"]])
        q, past = to_query.T @ here.T, np.ones((heads + size + 1, wide), x.dtype)
        np.matmul(to_past.T, x.T, out=past[:-1])
        q, k, v = by_window(q), by_window(past[:heads]), by_window(past[heads:])
        e = q.transpose(0, 2, 1) @ k
        np.exp(np.clip(e, -60, 60, out=e), out=e)
        e *= np.exp(p["near"])[self.distance] * self.earlier
        mixed = np.empty((size + 1, n), x.dtype)
        np.matmul(v, e.transpose(0, 2, 1), out=by_window(mixed))
        seen = np.ones((2 * size + 1, n), x.dtype)
        seen[:size] = here.T
        a = np.divide(mixed[:-1], mixed[-1], out=seen[size:-1])
        h = np.ones((n, p["in"].shape[1] + 1), x.dtype)
        np.matmul(seen.T, p["in"], out=h[:, :-1])
        np.maximum(h, 0, out=h)
        group = np.minimum(y // self.members, self.groups)
        order = np.argsort(group.astype(np.uint8), kind="stable")
        h, y, group = h.take(order, 0), y[order], group[order]
        edges = np.searchsorted(group, np.arange(self.groups + 1)).tolist()
        # Backwards.
        g_out = h @ p["group"]
        _less_goal(g_out, group, n)
        np.matmul(h.T, g_out, out=grad["group"])
        dh = g_out @ p["group"].T
        known = edges[-1]
        m_out, dm = np.empty((known, self.members), x.dtype), np.empty((known, h.shape[1]), x.dtype)
        spans = [(c, slice(low, high)) for c, (low, high) in enumerate(pairwise(edges)) if low < high]
        for c, rows in spans:
            np.matmul(h[rows], p["member"][c], out=m_out[rows])
        _less_goal(m_out, y[:known] % self.members, n)
        grad["member"][:] = 0
        for c, rows in spans:
            np.matmul(h[rows].T, m_out[rows], out=grad["member"][c])
            np.matmul(m_out[rows], p["member"][c].T, out=dm[rows])
        dh[:known] += dm
        dh *= h > 0
        back = np.empty_like(order)
        back[order] = np.arange(n)
        dh = dh.take(back, 0)[:, :-1]
        np.matmul(seen, dh, out=grad["in"])
        d_seen = p["in"][:-1] @ dh.T
        d_mixed = np.empty_like(mixed)
        np.divide(d_seen[size:], mixed[-1], out=d_mixed[:-1])
        np.negative(np.einsum("ij,ij->j", d_mixed[:-1], a), out=d_mixed[-1])
        ds = by_window(d_mixed).transpose(0, 2, 1) @ v
        ds *= e
        dq, d_past = np.empty((heads, n), x.dtype), np.empty((heads + size, wide), x.dtype)
        np.matmul(k, ds.transpose(0, 2, 1), out=by_window(dq))
        np.matmul(q, ds, out=by_window(d_past[:heads]))
        np.matmul(by_window(d_mixed[:-1]), e, out=by_window(d_past[heads:]))
        grad["query"][:] = here.T @ dq.T * np.float32(heads ** -0.5)
        d_to_past = x.T @ d_past.T
        grad["key"][:], grad["value"][:] = d_to_past[:, :heads], d_to_past[:, heads:]
        grad["near"][:] = np.bincount(self.distance.ravel(), ds.sum(0).ravel(), 2 * st)
        dx = to_past @ d_past
        d_here = to_query @ dq
        d_here += d_seen[:size]
        dx.reshape(size, len(x_ids), -1)[:, :, self.context:] += d_here.reshape(size, len(x_ids), st)
        ids = x_ids.ravel().astype(np.int64)
        for column, values in zip(grad["embed"].T, dx):
            column[:] = np.bincount(ids, values, len(p["embed"]))

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """The trained model with all that depends on one token alone looked up per rank.

    ``context`` equals ``step``, so with one blank stretch before each text the
    windows of all texts lie evenly on one array and need no copies."""

    def __init__(self, model: AttentionModel) -> None:
        p, self.head, self.step = model.named(model.weights), model.head, model.step
        self.rank, self.rare_log, self.groups, self.members = model.rank, model.rare_log, model.groups, model.members
        blank = np.zeros((self.head + 2, 1), np.float32)
        one = blank + 1
        blank[-1] = -1000  # keys of blank places get no attention
        self.query = np.hstack([p["embed"] @ p["query"] * np.float32(0.25), one])
        self.key = np.hstack([p["embed"] @ p["key"], blank])
        size = p["embed"].shape[1]
        self.value = np.hstack([p["embed"] @ p["value"] @ p["in"][size:-1], one])
        self.own = np.hstack([p["embed"] @ p["in"][:size] + p["in"][-1], one * 0])
        self.near = np.exp(p["near"])[model.distance] * model.earlier
        self.group, self.member = p["group"], p["member"]

    def log10(self, texts: list[np.ndarray], chunk: int = 512) -> np.ndarray:
        """log10 probability of each text (subword ids) and of its end."""
        st = self.step
        windows = np.array([len(t) // st + 2 for t in texts])
        starts = np.cumsum(windows * st) - windows * st + st
        x = np.full(windows.sum() * st + st, self.head + 1, np.int32)
        y = np.full(len(x), -1, np.int32)
        out = np.zeros(len(texts))
        for n, (t, s) in enumerate(zip(texts, starts.tolist())):
            ranks = self.rank[t]
            x[s], y[s + len(t)] = 0, 0
            x[s + 1:s + 1 + len(t)] = ranks
            y[s:s + len(t)] = ranks
            out[n] = self.rare_log[t[ranks == self.head]].sum(dtype=np.float64)
        logs = np.concatenate([self._chunk(x[a * st:(a + chunk + 1) * st], y[(a + 1) * st:(a + chunk + 1) * st])
                               for a in range(0, len(x) // st - 1, chunk)])
        return out + np.add.reduceat(logs, starts - st, dtype=np.float64)

    def _chunk(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """log10 probability of each goal ``y``; ``x`` has one more stretch before. Blank goals give 0."""
        st, n = self.step, len(y) // self.step
        over = lambda z: as_strided(z, (n, 2 * st, z.shape[1]), (st * z.strides[0], *z.strides))
        e = self.query.take(x[st:], 0).reshape(n, st, -1) @ over(self.key.take(x, 0)).transpose(0, 2, 1)
        np.exp(np.minimum(e, 60, out=e), out=e)
        e *= self.near
        mixed = (e @ over(self.value.take(x, 0))).reshape(n * st, -1)
        there = np.flatnonzero(y >= 0)
        goal = y[there]
        group = np.minimum(goal // self.members, self.groups)
        order = np.argsort(group.astype(np.uint8), kind="stable")
        there, goal, group = there[order], goal[order], group[order]
        h = mixed.take(there, 0)
        h /= h[:, -1:].copy()  # the last column is now 1, for the biases
        h += self.own.take(x[st:].take(there), 0)
        np.maximum(h, 0, out=h)
        found = _log_share(h @ self.group, group)
        edges = np.searchsorted(group, np.arange(self.groups + 1)).tolist()
        out = np.empty((edges[-1], self.members), h.dtype)
        for g, (a, b) in enumerate(pairwise(edges)):
            if a < b:
                np.matmul(h[a:b], self.member[g], out=out[a:b])
        found[:len(out)] += _log_share(out, goal[:len(out)] % self.members)
        logs = np.zeros(len(y), np.float32)
        logs[there] = found / np.float32(np.log(10))
        return logs


def _log_share(z: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the softmax at one column per row."""
    np.minimum(z, 60, out=z)
    picked = z[np.arange(len(z)), chosen]
    return picked - np.log(np.exp(z, out=z) @ np.ones(z.shape[1], np.float32))


def _less_goal(z: np.ndarray, goal: np.ndarray, n: int) -> None:
    """Turn outputs, a row for each goal, into the slope of the loss by them, a mean over ``n`` goals."""
    np.exp(np.clip(z, -60, 60, out=z), out=z)
    z *= (np.float32(1 / n) / (z @ np.ones(z.shape[1], z.dtype)))[:, None]
    z[np.arange(len(z)), goal] -= np.float32(1 / n)


def held_out(doc_id: Column) -> Column:
    """One document in five, by the CRC-32 of its id, is kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def count_words(docs: DataFrame, tokenizer_file: str, flush: int = 300_000) -> DataFrame:
    """(subword, word, n): how often each word, by its hash, each text's end and
    each subword, by its id, occur in ``docs``. Only ``subword`` tells ids from hashes."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_file)
        seen: Counter = Counter()

        def rows() -> Iterator[pd.DataFrame]:
            yield pd.DataFrame({"subword": False, "word": np.fromiter(map(word_hash, seen), np.int64, len(seen)), "n": np.fromiter(seen.values(), np.int64, len(seen))})
            seen.pop(END_WORD, None)
            ids, ends = encoder.encode(seen.keys())
            times = np.repeat(np.fromiter(seen.values(), np.int64, len(seen)), np.diff(ends, prepend=0))
            found = np.bincount(ids, times, encoder.n_vocab).astype(np.int64)
            seen.clear()
            yield pd.DataFrame({"subword": True, "word": np.flatnonzero(found), "n": found[found > 0]})

        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text))
                seen[END_WORD] += 1
                if len(seen) > flush:
                    yield from rows()
        yield from rows()

    return docs.select("text").mapInPandas(count, "subword boolean, word long, n long").groupBy("subword", "word").agg(F.sum("n").alias("n"))


def rank_runs(docs: DataFrame, tokenizer_file: str, rank: np.ndarray, length: int = 1 << 14) -> DataFrame:
    """The ranks of all texts, each with its end, in runs of ``length`` and shorter last ones."""
    shared = docs.sparkSession.sparkContext.broadcast(rank)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from join_ranks(batches, WordEncoder(tokenizer_file), shared.value, length)

    return docs.select("text").mapInPandas(runs, "ranks binary")


def join_ranks(batches: Iterator[pd.DataFrame], encoder: WordEncoder, rank: np.ndarray, length: int, texts_at_once: int = 200) -> Iterator[pd.DataFrame]:
    """Runs of ranks, handed on after every few texts: the words and ranks of a
    whole batch, which may hold thousands of long texts, would take several times its size."""
    known: dict[bytes, bytes] = {}
    end, size = rank[-1:].tobytes(), length * rank.itemsize
    left = b""
    for batch in batches:
        for at in range(0, len(batch), texts_at_once):
            texts = [*map(words_of, batch["text"].iloc[at:at + texts_at_once])]
            if len(known) > 400_000:
                known.clear()
            new = {w for words in texts for w in words if w not in known}
            ids, ends = encoder.encode(new)
            known.update(zip(new, cut(rank[ids], ends)))
            joined = left + b"".join(part for words in texts for part in (*map(known.__getitem__, words), end))
            whole = len(joined) // size * size
            left = joined[whole:]
            if whole:
                yield pd.DataFrame({"ranks": [joined[at:at + size] for at in range(0, whole, size)]}, dtype=object)
    yield pd.DataFrame({"ranks": [left] if left else []}, dtype=object)


def train_model(docs: DataFrame, counts: DataFrame, tokenizer_file: str, share: int = 2_000_000, rounds: int = 8) -> AttentionModel:
    """Fit the model on all of ``docs``, whose subwords are in ``counts``.

    The texts are dealt out in shares of ``share`` subwords or somewhat more. In
    each round every share trains a copy of the model on its next part, and the
    copies are averaged, weighted by their steps."""
    found = {r["word"]: r["n"] for r in counts.where("subword").collect()}
    model = AttentionModel(Counter(found), WordEncoder(tokenizer_file).n_vocab)
    shares = max(1, sum(found.values()) // share)
    rounds = rounds if shares > 1 else 1
    context = docs.sparkSession.sparkContext
    runs = cut_lineage(rank_runs(docs, tokenizer_file, model.rank).repartition(shares)).rdd
    for part in range(rounds):
        shared = context.broadcast(model)

        def train(rows: Iterator) -> Iterator[np.ndarray]:
            copy = deepcopy(shared.value)  # tasks of one worker get the same object
            ids = np.frombuffer(b"".join(r["ranks"] for r in rows), copy.rank.dtype)
            steps = copy.train(ids, part=part, parts=rounds)
            yield np.append(copy.state(), 1) * steps

        total = runs.mapPartitions(train).treeReduce(np.add)
        if total[-1]:
            model.restore(total[:-1] / total[-1])
        shared.unpersist()
    return model


def score_texts(docs: DataFrame, tokenizer_file: str, common_words: int = 200_000) -> DataFrame:
    """Score each document (doc_id, text), learning from those not ``held_out``.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (seen in
    training), train_tokens, base_score (log10 probability by smoothed word
    frequency) and score (the model's). Both learn from all training texts.
    Counts of the ``common_words`` most frequent words go to every task; the
    others are joined by hash, so both are exact for a corpus of any size. Null
    and empty texts hold only their end; repeated rows are scored alike.
    """
    training = docs.where(~held_out(F.col("doc_id")))
    both = cut_lineage(count_words(training, tokenizer_file))
    counts = both.where("NOT subword").drop("subword")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = {r["word"]: r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(common_words).collect()}
    scorer = train_model(training, both, tokenizer_file).scorer()
    shared = docs.sparkSession.sparkContext.broadcast((scorer, common))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer, known = shared.value
        encoder = WordEncoder(tokenizer_file)
        ids: dict[bytes, bytes] = {}
        weight: dict[bytes, float] = {}
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at:at + 200]
                texts = [words_of(t) for t in part["text"]]
                if len(ids) > 400_000:
                    ids.clear()
                    weight.clear()
                new = {w for words in texts for w in words if w not in ids}
                found, ends = encoder.encode(new)
                ids.update(zip(new, cut(found.astype(np.int32), ends)))
                counts = np.fromiter((known.get(word_hash(w), np.nan) for w in new), np.float64, len(new))
                weight.update(zip(new, np.log10(counts + 0.5).tolist()))
                weight[END_WORD] = np.log10(known.get(word_hash(END_WORD), np.nan) + 0.5)
                scores = scorer.log10([np.frombuffer(b"".join(map(ids.__getitem__, words)), np.int32) for words in texts])
                rows = []
                for doc_id, words, value in zip(part["doc_id"], texts, scores):
                    words.append(END_WORD)
                    logs = np.fromiter(map(weight.__getitem__, words), np.float64, len(words))
                    rare = np.flatnonzero(np.isnan(logs))
                    rows.append((doc_id, len(words), len(words) - len(rare), np.nansum(logs), value, [word_hash(words[i]) for i in rare]))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in SCORED.split(", ")]).astype({"doc_id": "Int64"})

    scored = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, SCORED)).withColumn("row", F.monotonically_increasing_id())
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum"), F.count("n").alias("n_rare")))
    mass = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * mass).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model and word-frequency scores of every document."""
    return score_texts(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
