"""Quality rules with a sequence model: a linear-chain conditional random field
labels each line content or boilerplate, and the content share decides."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecospark.llm.common import labelled_sample, table, with_row

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\v\f\r"
SENTENCE_END = (".", "!", "?", "…", '."', '!"', '?"')
#: What a line's numbers mean; each lies between 0 and 1.
LINE_FEATURES = ("always one", "symbols per character, times ten", "upper-case share", "words equal to the one before",
                 "words seen before in the line", "line seen before", "no sentence end", "under four words")
#: Weights towards boilerplate before any training, which also hold where no
#: labelled documents exist: symbols, capitals and repetition speak for it.
PRIOR_WEIGHTS = np.array([-3.0, 5.0, 3.0, 5.0, 2.0, 1.5, 0.5, 0.5])
#: Prior scores of a step between (content, boilerplate) lines.
PRIOR_STEPS = np.array([[0.5, -0.5], [-0.5, 0.5]])

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, n_lines long, content_share double, kept boolean")


def repeated_words(words: list[bytes], width: int = 8) -> int:
    """Number of words inside ``width``-word windows that occur twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    repeated, covered = np.isin(windows, twice), np.zeros(len(words), bool)
    for k in range(width):
        covered[k:k + n] |= repeated
    return int(covered.sum())


def line_features(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of LINE_FEATURES and the word count of each line (all have words)."""
    rows, sizes, seen = [], [], set()
    for line in lines:
        words = line.split()
        n = len(words) or 1
        rows.append((1.0, min(1.0, 10 * sum(map(line.count, SYMBOLS)) / len(line)),
                     sum(map(str.isupper, words)) / n, sum(a == b for a, b in pairwise(words)) / n,
                     1 - len(set(words)) / n, line in seen, not line.rstrip().endswith(SENTENCE_END), n < 4))
        seen.add(line)
        sizes.append(n)
    return np.array(rows, np.float64).reshape(-1, len(LINE_FEATURES)), np.array(sizes)


def viterbi(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Best labelling, True for boilerplate: ``scores`` speak for it line by
    line, ``steps`` for each pair of neighbouring labels. Ties go to content."""
    (cc, cb), (bc, bb) = steps.tolist()
    content, boiler, back = 0.0, 0.0, []
    for k, s in enumerate(scores.tolist()):
        if k:
            from_content = (content + cc >= boiler + bc, content + cb >= boiler + bb)
            content, boiler = max(content + cc, boiler + bc), max(content + cb, boiler + bb)
            back.append(from_content)
        boiler += s
    label = boiler > content
    labels = [label]
    for from_content in reversed(back):
        label = not from_content[label]
        labels.append(label)
    return np.array(labels[::-1], bool)


def train_field(texts: list[np.ndarray], boilerplate: list[bool], rounds: int = 150,
                pull: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field by gradient ascent on the mean log-likelihood per text.

    ``texts`` hold line features; all lines of a text share its label. A
    Gaussian prior of strength ``pull`` about PRIOR_WEIGHTS and PRIOR_STEPS
    keeps weights finite. Texts are padded and run through the
    forward-backward recursion together.
    """
    weights, steps = PRIOR_WEIGHTS.copy(), PRIOR_STEPS.copy()
    if len(set(boilerplate)) < 2:
        return weights, steps
    n, longest = len(texts), max(map(len, texts))
    x = np.zeros((n, longest, len(LINE_FEATURES)))
    for i, t in enumerate(texts):
        x[i, :len(t)] = t
    there = np.arange(longest) < np.array([len(t) for t in texts])[:, None]
    y = np.array(boilerplate, float)
    pairs_seen = np.zeros((2, 2))
    for k in (0, 1):
        pairs_seen[k, k] = there[:, 1:][y == k].sum()
    length = there.sum(1)
    moment, square = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for r in range(1, rounds + 1):
        unary = np.stack([np.zeros((n, longest)), x @ weights], -1)
        ahead, behind = unary.copy(), np.zeros_like(unary)
        for t in range(1, longest):
            into = np.logaddexp(ahead[:, t - 1, 0, None] + steps[0], ahead[:, t - 1, 1, None] + steps[1])
            ahead[:, t] += into
        for t in range(longest - 2, -1, -1):
            out = behind[:, t + 1] + unary[:, t + 1]
            new = np.logaddexp(steps[:, 0] + out[:, 0, None], steps[:, 1] + out[:, 1, None])
            behind[:, t] = np.where(there[:, t + 1, None], new, 0)
        total = np.logaddexp(*np.moveaxis(ahead[np.arange(n), length - 1], -1, 0))[:, None]
        marginal = np.exp(ahead[..., 1] + behind[..., 1] - total) * there
        slope = np.einsum("nt,ntf->f", y[:, None] * there - marginal, x) / n
        pair = np.exp(ahead[:, :-1, :, None] + steps + (unary + behind)[:, 1:, None, :] - total[..., None, None])
        slope_steps = (pairs_seen - (pair * there[:, 1:, None, None]).sum((0, 1))) / n
        g = np.concatenate([slope - pull * (weights - PRIOR_WEIGHTS), (slope_steps - pull * (steps - PRIOR_STEPS)).ravel()])
        moment, square = 0.9 * moment + 0.1 * g, 0.99 * square + 0.01 * g * g
        move = 0.1 * (moment / (1 - 0.9 ** r)) / (np.sqrt(square / (1 - 0.99 ** r)) + 1e-8)
        weights, steps = weights + move[:-4], steps + move[-4:].reshape(2, 2)
    return weights, steps


def fit_line_field(docs: DataFrame, labels: DataFrame, sample_docs: int = 2000,
                   max_lines: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Train on at most ``sample_docs`` labelled documents (quality 0: boilerplate)
    of at most ``max_lines`` lines. Without both kinds the prior weights hold."""
    @F.pandas_udf("array<array<double>>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([line_features(_worded_lines(t))[0].tolist() for t in texts], dtype=object)

    sample = (labelled_sample(docs, labels, sample_docs, "quality")
              .select("doc_id", "quality", features("text").alias("lines"))
              .where(F.size("lines").between(1, max_lines)).collect())
    sample.sort(key=lambda r: (r["doc_id"], r["lines"]))
    return train_field([np.array(r["lines"]) for r in sample], [r["quality"] == 0 for r in sample])


def _worded_lines(text: str) -> list[str]:
    return [line for line in text.split("\n") if line.strip(ASCII_SPACE)]


def judge(text: str | None, weights: np.ndarray, steps: np.ndarray, min_share: float) -> tuple:
    """The values of COUNTS for one text."""
    text = text or ""
    words = text.encode().split()
    lines = _worded_lines(text)
    repeat = repeated_words(words)
    failed = len(words) < 20 or 100 * repeat > 30 * len(words)
    features, sizes = line_features(lines)
    share = float(sizes[~viterbi(features @ weights, steps)].sum() / sizes.sum()) if lines else 0.0
    return (len(words), len(text) - sum(map(text.count, ASCII_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeat, failed, len(lines), share, not failed and share >= min_share)


def line_quality(text: Column, field: tuple[np.ndarray, np.ndarray], min_share: float = 0.5) -> Column:
    """Struct of COUNTS for a text column.

    Words end at ASCII white space. base_failed marks texts of under 20 words
    or with over 30 % of their words in repeated 8-word windows; of the rest,
    those stay whose content lines hold at least ``min_share`` of the words.
    Null and empty texts have no words and fail.
    """
    weights, steps = field

    @F.pandas_udf(COUNTS)
    def rate(texts: pd.Series) -> pd.DataFrame:
        names = [c.split()[0] for c in COUNTS.split(", ")]
        return pd.DataFrame([judge(t, weights, steps, min_share) for t in texts], columns=names)

    return rate(text)


def keep_content(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged; repeated rows pass alike."""
    rated = with_row(docs, quality=line_quality(docs["text"], fit_line_field(docs, labels)))
    return rated.where("quality.kept").select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = table(spark, data_dir, "documents")
    field = fit_line_field(docs, table(spark, data_dir, "labels"))
    return docs.select("doc_id", line_quality(docs["text"], field).alias("q")).select("doc_id", "q.*")
