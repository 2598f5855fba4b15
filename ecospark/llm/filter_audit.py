"""What each filter of a text pipeline removes, for every order of the filters.

Exact copies are found with radix tries over whole texts. Every task first puts
its own texts into a trie, so a text copied a million times leaves the task
once; the rest is dealt by ranges of text prefixes, and a trie for each range
names the smallest id of every text. Documents then shrink to the letters of
the filters they fail, which are counted and looked at in every order.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate, permutations
from math import factorial
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecospark.llm.common import table

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

#: Filters by letter. Each takes a text, its UTF-8 bytes and its words (bytes
#: between ASCII white space) and tells whether the text fails.
RULES: dict[str, Callable[[str, bytes, list[bytes]], bool]] = {
    "A": lambda text, raw, words: len(words) < 50,
    "B": lambda text, raw, words: 100 * len(set(words)) < 65 * len(words),
    "C": lambda text, raw, words: 100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 5 * len(text),
    "D": lambda text, raw, words: len(raw) != len(raw.translate(None, SYMBOLS)),
}
#: Letter of the filter that rejects copies of a document with a smaller id.
COPY = "E"

FAILED = (("doc_id", pa.int64()), ("part", pa.string()), ("fails", pa.string()))
FAILED_DDL = "doc_id long, part string, fails string"


class Node:
    """A trie node: the text on the edge above it, the nodes below by first
    character, and (smallest id, rows with that id) if a text ends here."""

    __slots__ = ("label", "below", "first")

    def __init__(self, label: str = ""):
        self.label, self.below, self.first = label, {}, None


def find_or_add(root: Node, text: str) -> Node:
    """The node at which ``text`` ends; edges are split where texts part."""
    node, at = root, 0
    while at < len(text):
        child = node.below.get(text[at])
        if child is None:
            child = node.below[text[at]] = Node(text[at:])
        elif not text.startswith(child.label, at):
            shared = len(os.path.commonprefix((child.label, text[at:at + len(child.label)])))
            upper = node.below[text[at]] = Node(child.label[:shared])
            child.label = child.label[shared:]
            upper.below[child.label[0]] = child
            child = upper
        node, at = child, at + len(child.label)
    return node


def add_row(node: Node, doc_id: int, row: tuple[str, str]) -> list[tuple]:
    """Put a row (part, failed filters) where its text ends; returns the rows
    now known to be copies, as (doc_id, part, failed filters)."""
    if node.first is None or doc_id < node.first[0]:
        beaten, node.first = node.first, (doc_id, [row])
        return [(beaten[0], part, fails + COPY) for part, fails in beaten[1]] if beaten else []
    if doc_id == node.first[0]:
        node.first[1].append(row)
        return []
    return [(doc_id, row[0], row[1] + COPY)]


def first_rows(root: Node) -> Iterator[tuple[int, str, str, str]]:
    """(doc_id, part, failed filters, text) of the smallest id of every text."""
    stack = [(root, "")]
    while stack:
        node, above = stack.pop()
        text = above + node.label
        if node.first:
            yield from ((node.first[0], *row, text) for row in node.first[1])
        stack += [(child, text) for child in node.below.values()]


def split_points(sample: list[tuple[str, int]], parts: int) -> list[str]:
    """Up to ``parts - 1`` prefixes that cut the sampled (text start, weight) into
    ranges of about equal weight, each only as long as it takes to tell two
    neighbours apart. A start common enough to fill several ranges comes back
    whole, once for each."""
    heads = [head for head, _ in sorted(sample)]
    ends = list(accumulate(weight for _, weight in sorted(sample)))
    points = []
    for k in range(1, parts if sample else 1):
        i = bisect_left(ends, ends[-1] * k / parts)
        last = heads[i - 1] if i else ""
        shared = len(os.path.commonprefix((last, heads[i])))
        points.append(heads[i] if last == heads[i] else heads[i][:shared + 1])
    return points


def bucket_of(text: str, points: list[str], head_chars: int) -> int:
    """The range that ``text`` belongs to. Where one prefix fills several
    ranges, the checksum of the whole text decides, so equal texts always meet."""
    head = text[:head_chars]
    low, high = bisect_left(points, head), bisect_right(points, head)
    return low + crc32(text.encode()) % (high - low + 1)


def failed_filters(docs: DataFrame, part: str, rules: Mapping[str, Callable] = RULES,
                   trie_bytes: int = 32_000_000, sample: int = 20_000, head_chars: int = 200) -> DataFrame:
    """(doc_id, part, fails): the letters of the filters that each document fails.

    ``part`` names a column of ``docs``. A document is a copy if a smaller
    doc_id has the same text anywhere in ``docs``. Null texts are empty, null
    parts are the empty string. Rows that share an id are one document, so none
    of them is a copy of the other; rows without an id are never copies and make
    none. ``docs`` must be a table or checkpoint, which a lost task reads again
    in the same order. About ``sample`` texts, of ``head_chars`` characters
    each, only decide where the ranges are cut; a trie holds about ``trie_bytes``.
    """
    docs = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long") + 100
    rows, total = docs.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = max(total // trie_bytes + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    heads = (docs.select(F.left("text", F.lit(head_chars)).alias("head"), size.alias("weight"))
             .sample(min(1.0, sample / max(rows, 1)), seed=1).collect())
    points = split_points([(row["head"], row["weight"]) for row in heads], buckets)

    def batch(rows: list[tuple], *fields: tuple[str, pa.DataType]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)],
                                          [name for name, _ in fields])

    def decided(rows: list[tuple]) -> pa.RecordBatch:
        return batch(rows, *FAILED)

    def dealt(rows: list[tuple]) -> pa.RecordBatch:
        return batch(rows, *FAILED, ("text", pa.string()), ("bucket", pa.int32()))

    def to_ranges(root: Node) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in first_rows(root):
            rows.append((*row, bucket_of(row[3], points, head_chars)))
            held += len(row[3])
            if held > trie_bytes // 8:
                yield dealt(rows)
                rows, held = [], 0
        yield dealt(rows)

    def within_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, held = Node(), 0
        for rows in batches:
            copies = []
            for doc_id, part, text in zip(*(column.to_pylist() for column in rows.columns)):
                raw = text.encode()
                words = raw.split()
                fails = "".join(letter for letter, rule in rules.items() if rule(text, raw, words))
                if doc_id is None:
                    copies.append((doc_id, part, fails))
                else:
                    copies += add_row(find_or_add(root, text), doc_id, (part, fails))
                held += len(raw) + 100
            yield dealt([(*row, None, (row[0] or 0) % buckets) for row in copies])
            if held > trie_bytes:
                yield from to_ranges(root)
                root, held = Node(), 0
        yield from to_ranges(root)

    def within_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Node()
        for rows in batches:
            done = []
            for doc_id, part, fails, text, _ in zip(*(column.to_pylist() for column in rows.columns)):
                if text is None:
                    done.append((doc_id, part, fails))
                else:
                    done += add_row(find_or_add(root, text), doc_id, (part, fails))
            yield decided(done)
        yield decided([row[:3] for row in first_rows(root)])

    return (docs.mapInArrow(within_tasks, f"{FAILED_DDL}, text string, bucket int")
            .repartitionById(buckets, F.col("bucket")).mapInArrow(within_ranges, FAILED_DDL))


def filter_orders(documents: DataFrame, letters: str) -> DataFrame:
    """Effect of every filter at every place of every order of ``letters``.

    ``documents`` holds part, fails and the booleans good and toxic. Returns for
    each part, filter_order and step: kept (pass this and all earlier filters),
    removed (fail this one first), redundant (fail it, but were removed before),
    unique_fails (fail only this one), good_lost and toxic_lost (such documents
    among the removed) and shapley, the filter's removed summed over all orders.
    """
    def count(condition: F.Column) -> F.Column:
        return F.count(F.when(condition, 1))

    patterns = documents.groupBy("part", "fails").agg(
        F.count("*").alias("n"), count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic"))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(letters)))
    steps = (patterns.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))))
    done = F.substring("filter_order", F.lit(1), F.col("step"))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)

    def passes(filters: F.Column) -> F.Column:
        return F.call_function("translate", filters, F.col("fails"), F.lit("")) == filters

    fails = F.contains("fails", F.substring("filter_order", F.col("step"), F.lit(1)))
    n = F.col("n")
    # A document that fails k filters is removed by each of them in 1 of k orders.
    in_orders = (n * factorial(len(letters)) / F.length("fails")).cast("long")
    sums = {
        "kept": (passes(done), n), "removed": (fails & passes(before), n), "redundant": (fails & ~passes(before), n),
        "unique_fails": (fails & (F.length("fails") == 1), n), "good_lost": (fails & passes(before), F.col("good")),
        "toxic_lost": (fails & passes(before), F.col("toxic")), "shapley": (fails, in_orders),
    }
    return steps.groupBy("part", "filter_order", "step").agg(
        *(F.sum(F.when(condition, value).otherwise(0)).alias(name) for name, (condition, value) in sums.items()))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source",
                  rules: Mapping[str, Callable] = RULES) -> DataFrame:
    """``filter_orders`` over all documents, with the copy filter as last letter.

    ``labels`` holds doc_id, quality (1: good) and toxic (1: toxic); documents
    without a label are neither. Repeated labels count once, the larger value.
    No documents give no rows.
    """
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    failed = failed_filters(docs, part, rules)
    return filter_orders(failed.join(known, failed["doc_id"] == known["labelled"], "left"), "".join(rules) + COPY)


def source_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter effects over all documents, for each source."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
