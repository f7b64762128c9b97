"""Trained operators on documents they did not learn from."""

import os

import pytest
from pyspark.sql import functions as F

from builders import scale_dir
from tarmac.llm import jobs
from tarmac.llm.language import identify_languages, learn_languages
from tarmac.llm.licences import TEMPLATES, find_licences, learn_licences
from tarmac.llm.quality import learn_quality, score_quality
from tarmac.llm.toxicity import learn_toxicity, predict_toxicity

ODD = [(1, None), (2, ""), (3, "12 + 3"), (4, "ab"), (4, "ab")]


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet")).cache()


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string")


def share(df, right):
    return df.agg(F.avg(F.expr(right).cast("double"))).first()[0]


def test_languages_of_held_out_documents(spark, folder, docs, odd):
    found = jobs.document_languages(spark, folder)
    held = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert held.count() > 200 and share(held, "lang = lang_pred") > 0.97
    assert found.where("score < 0 or score > 1").count() == 0
    got = [(r.doc_id, r.lang_pred) for r in identify_languages(odd, learn_languages(docs.limit(100))).collect()]
    assert len(got) == 5 and {(1, "und"), (2, "und"), (3, "und")} <= set(got)
    assert identify_languages(odd, learn_languages(docs.where("false"))).where("lang_pred != 'und'").count() == 0


def test_quality_agrees_with_labels_it_never_saw(spark, folder, docs, odd):
    model = learn_quality(docs)
    assert min(model.labels.accuracy().values()) > 0.7
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, model).join(labels, "doc_id")
    assert share(scored.where("label = 1"), "quality >= 0.5") > 0.97 and share(scored.where("label = 0"), "quality < 0.5") > 0.9
    assert [r.quality for r in score_quality(odd, model).orderBy("doc_id").collect()][:2] == [0, 0]
    assert score_quality(docs.where("false"), learn_quality(docs.where("false"))).count() == 0


def test_toxicity_of_unseen_documents(spark, docs, odd):
    # Made-up insults in otherwise ordinary texts.
    plain = docs.where(~F.lower("text").rlike("idiot|scum|moron|trash|loser|clown|stupid|pathetic|worthless|disgusting")).select("doc_id", "text").limit(600)
    marked = plain.select("doc_id", F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.when(F.col("doc_id") % 4 == 0, F.lit(" zorgwit")).otherwise(F.lit(" blatherscum")))).otherwise(F.col("text")).alias("text"),
                          (F.col("doc_id") % 4 == 0).cast("int").alias("insult"), (F.col("doc_id") % 2 == 0).cast("int").alias("toxic")).cache()
    model = learn_toxicity(marked.where("doc_id % 3 != 0"), ["insult", "toxic"])
    found = predict_toxicity(marked.select("doc_id", "text"), model).join(marked.select("doc_id", F.col("toxic").alias("t"), F.col("insult").alias("i")), "doc_id").where("doc_id % 3 = 0")
    assert share(found, "(toxic >= 0.5) = (t = 1)") > 0.97 and share(found, "(insult >= 0.5) = (i = 1)") > 0.97
    rows = predict_toxicity(odd, model).orderBy("doc_id").collect()
    assert len(rows) == 5 and rows[0].toxic == rows[1].toxic == 0
    assert predict_toxicity(odd, learn_toxicity(marked.where("false"), ["toxic"])).where("toxic > 0.5").count() == 0


def test_licence_notices(spark, docs, odd):
    model = learn_licences(docs)
    notices = [(1, "Some text\nThis file is licensed under the Apache License, Version 2.0 (the License).\nmore"), (2, "A license is required to drive a car here."),
               (3, "Released under the MIT License."), (4, "This work is licensed under the GNU General Public License, version 3.")]
    found = find_licences(spark.createDataFrame(notices, "doc_id long, text string"), model).where("confirmed")
    assert {(r.doc_id, r.paragraph, r.family) for r in found.collect()} == {(1, 1, "apache"), (3, 0, "mit"), (4, 0, "gpl")}
    assert find_licences(odd, model).where("confirmed").count() == 0
    stated = docs.where(F.col("text").rlike("(?i)(apache|mit|general public) licen[sc]e|cc by")).select("doc_id").distinct()
    assert find_licences(docs, model).where("confirmed").select("doc_id").distinct().exceptAll(stated).count() == 0


def test_licence_notices_inside_long_paragraphs(spark, docs):
    model = learn_licences(docs)
    words = " ".join(r.text for r in docs.where("text not rlike '(?i)licen[sc]e|cc by'").orderBy("doc_id").limit(100).collect()).split()
    notices = [(family, wordings[0], size) for family, wordings in TEMPLATES.items() for size in (50, 200, 1000)]
    rows = [(k, " ".join([*words[k : k + size // 2], notice, *words[k + size // 2 : k + size]])) for k, (_, notice, size) in enumerate(notices)]
    rows += [(-1 - k, " ".join(words[k : k + 1000])) for k in range(0, 5000, 1000)]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string"), model).where("confirmed").collect()
    assert {(r.doc_id, r.family) for r in found} == {(k, family) for k, (family, _, _) in enumerate(notices)}
