"""Stages from documents to batches, on small rows made up for the tests."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline

ITEM = " ".join(f"term{i}" for i in range(20))
FORM = "doc_id long, text string, lang string"


def test_rows_with_null_or_repeated_ids_are_judged_by_their_texts(spark, tmp_path):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in ("one", "two", "three"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(7, one, None), (7, two, None), (5, two, None), (None, three, None), (None, three, None), (None, f"see {ITEM}", None)], FORM)
    single = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert sorted(map(str, single.collect())) == sorted(map(str, [r for k, r in enumerate(docs.collect()) if k not in (1, 4)]))
    clean = corpus_pipeline.without_benchmarks(spark, single, str(tmp_path))
    assert sorted(r["text"] for r in clean.collect()) == sorted([one, two, three])


def test_noise_goes_and_missing_languages_are_filled_in(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(5)
    noise = [(-i, " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(60)), None) for i in range(1, 21)]
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 5 != 0, F.col("lang")))
    kept = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, hidden.union(spark.createDataFrame(noise, FORM)), folder).collect()}
    known = {r["doc_id"]: r["lang"] for r in docs.where(F.col("text").rlike(r"\p{L}")).collect()}
    assert not [i for i in kept if i < 0]
    assert len(kept) >= 0.99 * len(known)
    assert sum(kept[i] == known[i] for i in kept) >= 0.99 * len(kept)
