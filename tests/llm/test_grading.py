"""Ordinal grades on held-out texts."""

import numpy as np

from ecospark.llm.grading import OrdinalModel, fit_grades, grade_text, label_grades
from texts import frame, odd_texts, prose


def graded(i):
    """Grade 0 has a made-up insult, grade 1 is capitals, grade 2 is prose."""
    words = prose(i, 80).split()
    return [" ".join([*words[:20], "grumblefoot", *words[20:]]), " ".join(words).upper(), " ".join(words)][i % 3]


def test_held_out_grades(spark):
    texts = [graded(i) for i in range(300)]
    docs = frame(spark, texts)
    model = fit_grades(docs, spark.createDataFrame([(i, i % 3) for i in range(200)], "doc_id long, grade int"), 3)
    assert model.cuts[0] <= model.cuts[1]
    rows = docs.where("doc_id >= 200").select("doc_id", grade_text(docs["text"], model).alias("g")).select("doc_id", "g.*").collect()
    assert np.mean([r.kept == (r.doc_id % 3 == 2) for r in rows]) > 0.95
    means = [np.mean([r.expected_grade for r in rows if r.doc_id % 3 == k]) for k in range(3)]
    assert means[0] < means[1] < means[2]


def test_odd_rows_and_no_labels(spark):
    docs = frame(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, grade int")
    model = fit_grades(docs, none, 3)
    rows = docs.select("doc_id", grade_text(docs["text"], model).alias("g")).select("doc_id", "g.*").collect()
    assert len(rows) == len(odd_texts()) and not any(r.kept for r in rows if r.doc_id < 3)
    assert docs.limit(0).select(grade_text(docs["text"], model)).count() == 0


def test_one_grade_only_and_label_grades(spark):
    model = OrdinalModel.fit([[1, 2], [3]], [2, 2], 3)
    assert model.grade([1])[1] > 0.9
    labels = spark.createDataFrame([(1, 0, 1), (2, 0, None), (3, None, None), (4, 1, 0)], "doc_id long, quality int, toxic int")
    assert [tuple(r) for r in label_grades(labels).orderBy("doc_id").collect()] == [(1, 0), (2, 1), (4, 2)]
