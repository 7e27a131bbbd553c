from pyspark.sql import functions as F

import corpus_pipeline
from tally.llm import jobs


def test_stages_keep_the_columns_and_pack_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    first = corpus_pipeline.keep_good_documents(spark, docs, sf0001)
    assert first.columns == docs.columns
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_texts_in_an_unlearned_language_go(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    finnish = ("Kylmänä talviaamuna vanha kalastaja käveli järven rannalle ja katseli, kuinka aurinko nousi metsän takaa. "
               "Hän oli asunut samassa talossa koko elämänsä, eikä hän halunnut muuttaa kaupunkiin, vaikka lapset pyysivät.")
    other = docs.where("text is not null").limit(1).selectExpr(*[f"'{finnish}' as text" if c == "text" else "null as lang" if c == "lang" else "-1L as doc_id" if c == "doc_id" else c for c in docs.columns])
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(other), sf0001)
    assert kept.where("doc_id = -1").count() == 0
    assert kept.count() == docs.where("text rlike '[a-zA-Z]'").count()


def test_the_quality_stage_keeps_what_the_classifier_marks_good(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs, "QUALITY_THRESHOLD", 0.95)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    good = jobs.document_quality(spark, sf0001).where("predicted = 1").select("doc_id").collect()
    assert sorted(corpus_pipeline.keep_good_documents(spark, docs, sf0001).select("doc_id").collect()) == sorted(good)


def test_stages_keep_clashing_columns_and_odd_rows_alike(spark, sf0001):
    """Made-up rows with the names that operators give their results."""
    names = ["statistics", "score", "lang_pred", "n_lines", "n_dropped", "class_id"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("*", *[F.lit(f"own {name}").alias(name) for name in names])
    odd = docs.limit(3).withColumn("text", F.when(F.col("doc_id") % 2 == 0, "")).withColumn("doc_id", F.lit(None).cast("long"))
    docs = docs.union(docs.limit(5)).union(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert kept.where(" or ".join(f"{name} is distinct from 'own {name}'" for name in names)).isEmpty()
        assert stage(spark, docs.limit(0), sf0001).count() == 0
    assert corpus_pipeline.pack_sequences(spark, docs, sf0001).where("doc_id is null").count() == 3


def test_documents_stay_when_there_is_nothing_to_learn_from(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.keep_good_documents(spark, docs, scratch).count() == docs.count()
    assert corpus_pipeline.keep_known_languages(spark, docs, scratch).count() == docs.count()
