"""Questions planted in documents are found, changed values included."""

from ecospark.llm.decontamination import NAME, NUMBER, UNIT, contaminated, marked_words, without_benchmark
from pyspark.sql import functions as F
from texts import frame, odd_texts, prose

QUESTION = "A train leaves at 9 and Alice rides 120 km to see Bob. How long must Alice wait if 120 km take 3 hours?"


def test_words_carry_typed_marks(spark):
    row = spark.createDataFrame([("We saw Anna run 3.5 km, then 7 dogs. Good!",)], "t string").select(marked_words(F.col("t")).alias("w")).first()
    assert row.w == ["we", "saw", NAME + "anna", "run", NUMBER + "3.5", UNIT + "km", "then", NUMBER + "7", "dogs", "good"]


def test_exact_and_changed_questions(spark):
    changed = QUESTION.replace("Alice", "Carla").replace("120", "80").replace("9", "7")
    muddled = changed.replace("see Bob. How long must Carla", "see Bob. How long must Dora").replace("if 80 km", "if 95 km")
    other = prose(50, 40)
    texts = odd_texts() + [f"{prose(1, 90)} {q} {prose(2, 90)}" for q in (QUESTION, changed, muddled, other)] + [prose(7, 400)]
    items = spark.createDataFrame([(1, QUESTION), (2, other), (3, None), (None, QUESTION), (4, "too short"), (5, "")], "item_id long, text string")
    n = len(odd_texts())
    docs = frame(spark, texts)
    got = {(r.doc_id, r.item_id): r.verbatim for r in contaminated(docs, items).collect()}
    assert got == {(n, 1): True, (n + 1, 1): False, (n + 3, 2): True}
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {n, n + 1, n + 3}


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (None, QUESTION)], "doc_id long, text string")
    items = spark.createDataFrame([(9, QUESTION), (9, QUESTION)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()] == [(1, 9)]
    assert contaminated(docs.limit(0), items).count() == contaminated(docs, items.limit(0)).count() == 0
    assert without_benchmark(docs, items).count() == 1


def test_copies_after_a_like_template_are_found(spark):
    numbers = "Which number comes next in the row 2, 4, 6, 8, 10, 12 if it goes on like this?"
    docs = frame(spark, [f"{prose(3, 30)} {numbers}", f"{QUESTION.replace('120', '80').replace('Alice', 'Carla').split('.')[0]}. {prose(4, 30)} {QUESTION}"])
    items = spark.createDataFrame([(1, numbers), (2, QUESTION)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.verbatim) for r in contaminated(docs, items).collect()} == {(0, 1, True), (1, 2, True)}


def test_each_position_and_short_questions(spark):
    question = "why do small green birds sing so loudly when morning light falls over quiet hills"
    docs = frame(spark, [f"{'so ' * k}{question.replace('loudly', 'softly')} today" for k in range(4)] + ["Well, who wrote this old book? We had 5 6 of them."])
    items = spark.createDataFrame([(1, question), (2, "Who wrote this old book?"), (3, "7 8"), (4, "5 6")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 2), (4, 4)}
