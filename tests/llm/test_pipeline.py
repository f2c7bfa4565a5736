import corpus_pipeline


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    words = [f"{a}{b}" for a in "the and with from this".split() for b in "ing ed er ly tion ness ful ous ward ship".split()]
    clean = {i: " ".join(words[(i * 7 + k * (i + 3)) % 50] + "ab"[k % 2] for k in range(60)) for i in range(6)}
    passage = "Question: which of these twelve made up words is not in the list below"
    texts = clean | {10: clean[5], 11: clean[1] + " more", 12: "123 ... 456", 13: None, 14: clean[0][:99] + " " + passage.upper()}
    docs = spark.createDataFrame([(i, t, "en" if i < 4 else None, "s") for i, t in texts.items()], "doc_id long, text string, lang string, chosen_id string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        assert docs.schema == before.schema
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [set(texts) - {12, 13}, set(texts) - {12, 13, 5}, set(texts) - {12, 13, 5, 11}, {0, 1, 2, 3, 4, 10}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept[-1]


def test_documents_without_labels_are_kept(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 ...", None), (3, None, None), (4, "漢字", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.in_a_language(spark, docs, str(tmp_path)).collect()} == {1, 4}
