"""Stages of the corpus pipeline on rows whose ids are null, repeated or shared."""

from collections import Counter

import corpus_pipeline


def test_rows_are_dropped_one_by_one(spark, tmp_path):
    # Made-up texts: one document in many copies, a benchmark passage, and clean texts that share ids with them.
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(1, text("a")), (1, text("a")), (2, text("a")), (None, text("a")), (2, text("b")), (None, text("c")), (None, text("c")),
            (3, text("bench")), (3, text("d")), (None, text("bench") + " more"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, text("bench"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")

    single = Counter(map(tuple, corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path)).collect()))
    assert single == Counter([(1, text("a")), (2, text("b")), (None, text("c")), (3, text("bench")), (3, text("d")), (None, None)])
    clean = Counter(map(tuple, corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()))
    assert clean == Counter(r for r in rows if "bench" not in (r[1] or ""))


def test_lists_that_grow_with_the_documents_are_not_sent_to_every_task(spark, tmp_path, capsys):
    # Made-up texts, each twice.
    spark.createDataFrame([(k, f"text {k // 2}", "s") for k in range(20)], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for stage, rows in (corpus_pipeline.keep_one_of_each, 10), (corpus_pipeline.mix, 30):
        done = stage(spark, docs, str(tmp_path))
        capsys.readouterr()
        done.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
        assert abs(done.count() - rows) <= 1


def test_every_column_passes_through_a_whole_run(spark, tmp_path):
    # Made-up pages of one site: a footer on all, one page in three copies, and columns whose names the stages might use.
    words = lambda k: "\n".join(" ".join(f"word{(k * 131 + 17 * i * j) % 997} and then some" for i in range(1, 5)) + "." for j in range(1, 6))
    rows = [(k, f"{words(min(k, 97))}\nAll rights reserved by nobody.", "site", 0, k + 1, "good", k * 2, f"dot {k}", None) for k in range(100)]
    names = ["doc_id", "text", "source", "n_chars", "copies", "quality", "_row", "a.b", "n_lines_dropped"]
    kinds = ["long", "string", "string", "long", "long", "string", "long", "string", "long"]
    spark.createDataFrame(rows, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds))).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "nothing of this kind")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")

    lined = corpus_pipeline.drop_boilerplate(spark, docs, str(tmp_path))
    lined.write.parquet(f"{tmp_path}/lined")
    assert lined.columns == names and {r.text for r in lined.collect()} == {words(k) for k in range(98)}
    single = corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(f"{tmp_path}/lined"), str(tmp_path))
    assert sorted(r.doc_id for r in single.collect()) == list(range(98))

    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_contaminated, corpus_pipeline.mix):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == names
        assert {tuple(r) for r in kept.collect()} <= {tuple(r) for r in docs.collect()}
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert done.columns == names
    for r in done.collect():
        assert (r.copies, r.quality, r._row, r["a.b"], r.n_lines_dropped) == (r.doc_id + 1, "good", r.doc_id * 2, f"dot {r.doc_id}", None)
        assert r.text == words(r.doc_id) and r.n_chars == len(r.text)


def test_an_empty_table_stays_empty(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
