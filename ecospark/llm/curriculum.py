"""Mix sources towards target weights that change in the course of training.

Each source has a weight at the start and at the end of training. The integral
of that line is its share of the mix; inverted, it tells for every word of a
source when it is due. All of it is DataFrame work: a source with a third of all
rows is summed up in slices, never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecospark.llm.common import table
from ecospark.session import cut_lineage

#: (weight at the start, weight at the end) of the first, second and third source, and so on in turn.
SCHEDULE = ((7.5, 2.5), (2.0, 2.0), (0.5, 1.5))


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedule: Sequence[tuple[float, float]], share: float,
                   max_repeats: float) -> DataFrame:
    """How many words each source (source, source_size) should give.

    ``share`` times all words are dealt by mean weight. No source gives more
    than ``max_repeats`` times its size; what that cuts off goes to the others by
    weight, and so on. Sources reach their limits in order of size over weight,
    so running sums in that order find the level at which this ends.
    """
    starts, ends = (F.array(*(F.lit(float(w[i])) for w in schedule)) for i in (0, 1))
    turn = (F.expr("row_number() OVER (ORDER BY source NULLS LAST)") - 1) % len(schedule)
    weighed = sizes.withColumn("turn", turn.cast("int")).select(
        "source", "source_size", starts[F.col("turn")].alias("starts_at"), ends[F.col("turn")].alias("ends_at"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("most"))
    weighed = weighed.withColumn("weight", (F.col("starts_at") + F.col("ends_at")) / 2)
    order = "OVER (ORDER BY most / weight, source NULLS LAST ROWS BETWEEN {} AND {})"
    before, after = order.format("UNBOUNDED PRECEDING", "1 PRECEDING"), order.format("CURRENT ROW", "UNBOUNDED FOLLOWING")
    everything = F.expr("sum(source_size) OVER ()") * F.lit(float(share))
    # The level if exactly the sources before this one were at their limit. It
    # rises as long as the next source is over its limit too, so the highest counts.
    level = (everything - F.coalesce(F.expr(f"sum(most) {before}"), F.lit(0.0))) / F.expr(f"sum(weight) {after}")
    highest = F.expr("max(level) OVER ()")
    return weighed.withColumn("level", level).select(
        "source", "source_size", "starts_at", "ends_at", F.least("most", F.col("weight") * highest).alias("target"))


def due(words: Column, target: Column, starts_at: Column, ends_at: Column) -> Column:
    """The time in [0, 1] by which a source has given ``words`` of its ``target``.

    With a weight that runs evenly from ``starts_at`` to ``ends_at``, a source has
    given target (s t + (e - s) t^2 / 2) / ((s + e) / 2) words at time t.
    """
    given = F.try_divide(words, target) * (starts_at + ends_at) / 2
    return F.coalesce(F.try_divide(2 * given, starts_at + F.sqrt(
        F.greatest(starts_at * starts_at + 2 * (ends_at - starts_at) * given, F.lit(0.0)))), F.lit(0.0))


def mix(docs: DataFrame, source: str = "source", schedule: Sequence[tuple[float, float]] = SCHEDULE,
        share: float = 1.5, max_repeats: int = 2, seed: int = 42, slices: int = 4096) -> DataFrame:
    """How much of each document the mix takes, and when.

    Sources take the weights of ``schedule`` in turn, by name in code point order,
    null last. Within a source, documents come in an order fixed by ``seed`` and
    their id. The mix takes whole documents until the target of the source is
    met and only a part of the last one; sources wanted more than once start
    over. Returns doc_id; size in words; source_size; target; taken, the words
    taken with repeats; and positions, when each take of the document begins
    (0: start of training, 1: end), empty if it isn't taken.

    Null texts have no words. Rows without an id and repeated rows count like
    any other. Documents without words are never taken. A slice of a source,
    one of ``slices``, is what a task sorts at a time.
    """
    shuffled = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    rows = docs.select("doc_id", F.col(source).cast("string").alias("source"), word_count("text").alias("size"))
    # Texts are read once; what follows only needs these few numbers.
    rows = cut_lineage(rows.withColumn("place", shuffled).withColumn("slice", F.pmod("place", F.lit(slices))))
    sliced = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    ahead = F.expr("sum(slice_size) OVER (PARTITION BY source ORDER BY slice) - slice_size")
    targets = source_targets(sliced.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             schedule, share, max_repeats).withColumnRenamed("source", "target_source")
    starts = sliced.withColumn("ahead", ahead).withColumnsRenamed({"source": "slice_source", "slice": "of_slice"})
    starts = starts.join(targets, F.equal_null("slice_source", "target_source")).drop("target_source", "slice_size")
    within = F.expr("sum(size) OVER (PARTITION BY source, slice ORDER BY place, doc_id "
                    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - size")
    placed = rows.withColumn("within", within).join(
        starts, F.equal_null("source", "slice_source") & (F.col("slice") == F.col("of_slice")))
    wanted = F.round("target").cast("long")
    begin = F.col("ahead") + F.col("within")
    takes = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda n: F.struct(
        (begin + n * F.col("source_size")).alias("after"),
        F.greatest(F.lit(0), F.least("size", wanted - begin - n * F.col("source_size"))).alias("words")))
    taken = F.filter(takes, lambda take: take["words"] > 0)
    return placed.select(
        "doc_id", "size", "source_size", "target",
        F.aggregate(taken, F.lit(0).cast("long"), lambda total, take: total + take["words"]).alias("taken"),
        F.transform(taken, lambda take: due(take["after"], F.col("target"), F.col("starts_at"), F.col("ends_at")))
        .alias("positions"))


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each take of a document, sorted by its position in training."""
    return mixed.select("doc_id", F.explode("positions").alias("position")).orderBy("position", "doc_id")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents by their first position in training, those left out last."""
    return mix(table(spark, data_dir, "documents")).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
