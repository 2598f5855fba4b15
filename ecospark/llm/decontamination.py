"""Benchmark questions in training documents, re-parameterised ones included.

Texts become templates: numbers, names and units give way to typed
placeholders. Template windows are joined by hash, and a match counts only if
each value of the question was exchanged for the same value throughout one place.
Column functions only; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecospark.llm.common import broadcast_if_small, table
from ecospark.session import cut_lineage

#: Private-use characters that start a placeholder: number, name, unit.
NUMBER, NAME, UNIT = "\ue000", "\ue001", "\ue002"
MARKS = f"{NUMBER}-{UNIT}"
UNITS = ("mm cm km kg mg g m l ml s ms min h hours minutes seconds days weeks years miles meters metres feet "
         "inches yards pounds ounces liters litres dollars euros cents percent degrees")

#: A capitalised word amid a sentence, not one that starts it.
NAME_IN_SENTENCE = r"\p{Lu}(?<=[\p{L}\p{N},;:] \p{Lu})\p{L}+"
SEPARATORS = rf"(?:[^\p{{L}}\p{{M}}\p{{N}}{MARKS}.,:/]|[.,:/](?!\p{{N}})|(?<!\p{{N}})[.,:/])+"
DIGITS = r"(?<![^ ])\p{N}[^ ]*"
UNIT_AFTER_NUMBER = rf"({NUMBER}[^ ]*) ({'|'.join(UNITS.split())})(?![^ ])"


def marked_words(text: Column) -> Column:
    """Lower-case words of ``text`` without punctuation; a number, name or unit
    keeps its value behind the character that marks its type."""
    named = F.regexp_replace(text, NAME_IN_SENTENCE, NAME + "$0")
    plain = F.regexp_replace(F.lower(named), SEPARATORS, " ")
    numbered = F.regexp_replace(plain, DIGITS, NUMBER + "$0")
    return F.split(F.trim(F.regexp_replace(numbered, UNIT_AFTER_NUMBER, "$1 " + UNIT + "$2")), " ")


def template_windows(words: Column, width: int | Column) -> Column:
    """Hashes of the ``width``-word template windows at every word."""
    template = F.transform(words, lambda w: F.when(_placeholder(w), F.left(w, F.lit(1))).otherwise(w))
    # The array is bound to a lambda variable, so it is built once and not per window.
    return F.flatten(F.transform(F.array(template), lambda t: F.when(
        F.size(t) >= width, F.transform(F.sequence(F.lit(0), F.size(t) - width),
                                        lambda i: F.xxhash64(F.slice(t, i + 1, width)))).otherwise(F.array().cast("array<bigint>"))))


def _placeholder(word: Column) -> Column:
    return word.between(NUMBER, UNIT + "\uffff")


def _slots(item_words: Column, i: Column, doc_words: Column, at: Column, width: int) -> Column:
    """(question value, document value) of the placeholders in the windows at words ``i`` and ``at``, from 0."""
    both = F.arrays_zip(F.slice(item_words, i + 1, width).alias("item"), F.slice(doc_words, at + 1, width).alias("doc"))
    return F.filter(both, lambda p: _placeholder(p["item"]))


def _first_slots(pairs: DataFrame, width: int) -> DataFrame:
    """``pairs`` with the slots of each question window at its first place in the document."""
    def slots(window: Column, i: Column) -> Column:
        at = F.array_position("windows", window).cast("int")
        found = _slots(F.col("item_words"), i, F.col("words"), F.greatest(at, F.lit(1)) - 1, width)
        return F.when(at > 0, found).otherwise(F.slice(found, 1, 0))

    return pairs.select("doc_id", "item_id", "matched_share", F.array_distinct(F.flatten(F.transform("item_windows", slots))).alias("slots"))


def _place_slots(pairs: DataFrame, width: int, min_share: float) -> DataFrame:
    """``pairs`` with the slots of each place that holds ``min_share`` of the question's windows.

    A place is a document position minus a question position."""
    hits = F.filter(F.transform("windows", lambda w, at: F.struct(w.alias("window"), at.alias("at"))),
                    lambda h: F.array_contains("item_windows", h["window"]))
    of_item = F.transform("item_windows", lambda w, i: F.struct(w.alias("window"), i.alias("i")))
    distinct = F.size(F.array_distinct("item_windows"))
    return (pairs.select("*", distinct.alias("n_windows"), F.explode(hits).alias("hit"))
            .select("*", F.explode(F.filter(of_item, lambda w: w["window"] == F.col("hit.window"))).alias("of"))
            .select("row", "doc_id", "item_id", "matched_share", "n_windows", "of.window", (F.col("hit.at") - F.col("of.i")).alias("place"),
                    _slots(F.col("item_words"), F.col("of.i"), F.col("words"), F.col("hit.at"), width).alias("slots"))
            .groupBy("row", "doc_id", "item_id", "matched_share", "n_windows", "place")
            .agg(F.size(F.collect_set("window")).alias("n_here"), F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"))
            .where(F.col("n_here") >= min_share * F.col("n_windows")).select("doc_id", "item_id", "matched_share", "slots"))


def _matches(texts: DataFrame, items: DataFrame, width: int, min_share: float) -> DataFrame:
    """(doc_id, item_id, matched_share, slots) of the questions found by windows of ``width`` words."""
    anchors = cut_lineage(items.select("item_id", F.explode("item_windows").alias("window")).distinct())
    found = (texts.select("doc_id", F.explode(template_windows(marked_words(F.col("text")), width)).alias("window"))
             .join(broadcast_if_small(anchors), "window").select("doc_id", "item_id").distinct())
    found = cut_lineage(found)
    # Written out, the word and window arrays are built once per text, not once per use.
    named = cut_lineage(texts.join(broadcast_if_small(found.select("doc_id").distinct()), "doc_id")
                        .select("doc_id", marked_words(F.col("text")).alias("words"))
                        .withColumn("windows", template_windows(F.col("words"), width))
                        .withColumn("row", F.monotonically_increasing_id()))
    share = F.size(F.array_intersect("item_windows", "windows")) / F.size(F.array_distinct("item_windows"))
    pairs = cut_lineage(named.join(broadcast_if_small(found), "doc_id").join(broadcast_if_small(items, 20_000), "item_id")
                        .withColumn("matched_share", share).where(F.col("matched_share") >= min_share))
    return _first_slots(pairs, width).unionByName(_place_slots(pairs, width, min_share))


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, min_words: int = 8,
                 min_share: float = 0.5) -> DataFrame:
    """Documents (doc_id, text) that hold a question of ``benchmark`` (item_id, text).

    Each pair that shares a ``width``-word template window is compared in full:
    at least ``min_share`` of the question's windows must be in the document,
    with consistent values at one place, or at the first place of each window,
    as in a copy with words put in. Questions of under ``min_words`` words are
    looked for as one whole window; those of values alone must have the same
    values. Returns doc_id, item_id, matched_share, n_slots and verbatim (no
    value was exchanged), one row per pair. Null texts, questions without words
    and rows without an id are left out; repeated rows count once.
    """
    size = F.size("item_words")
    items = cut_lineage(benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
                        .select("item_id", marked_words(F.col("text")).alias("item_words"))
                        .where(F.col("item_words") != F.array(F.lit("")))
                        .withColumn("width", F.when(size >= min_words, width).otherwise(size))
                        .withColumn("item_windows", template_windows(F.col("item_words"), F.col("width")))
                        .withColumn("values_only", F.forall("item_words", _placeholder)))
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    widths = sorted(r["width"] for r in items.select("width").distinct().collect()) or [width]
    found = reduce(DataFrame.unionByName, (_matches(texts, items.where(F.col("width") == w), w, min_share) for w in widths))
    alone = items.where("values_only").select("item_id").distinct().withColumn("alone", F.lit(True))
    values = F.size(F.array_distinct(F.transform("slots", lambda p: p["item"])))
    same = F.forall("slots", lambda p: p["item"] == p["doc"])
    return (found.where(values == F.size("slots")).join(broadcast_if_small(alone), "item_id", "left").where(F.col("alone").isNull() | same)
            .groupBy("doc_id", "item_id")
            .agg(F.max("matched_share").alias("matched_share"), F.max(F.size("slots")).alias("n_slots"), F.bool_or(same).alias("verbatim")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a question; rows without an id stay."""
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["found_id"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question's id."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
