"""The whole pipeline on a few made-up documents."""

import corpus_pipeline
from texts import prose

QUESTION = prose(500, 40)


def test_stages_take_effect(spark, tmp_path):
    junk = " ".join(w + "###" for w in prose(5, 60).split())
    texts = [prose(i, 80) for i in range(10)] + [prose(3, 80), junk, f"{prose(20, 50)} {QUESTION}", prose(21, 60) + " mail a.b@c.example", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for name, df in (("documents", docs), ("labels", spark.createDataFrame([], "doc_id long, quality int, toxic int")),
                     ("benchmark", spark.createDataFrame([(1, QUESTION)], "item_id long, text string"))):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(10), 13} and kept[13].endswith("mail [EMAIL]")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(kept)
