"""Each stage of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

OWN = {"en": ["the", "with", "that", "shell", "house"], "de": ["und", "schon", "nicht", "zwei", "über"]}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, block string, size int, score double, uses int, pattern int"


def prose(rng, lang, n=60):
    return " ".join(rng.choice(OWN[lang]) + rng.choice(["", "er", "ing", "lich", "s"]) + rng.choice("abcdefgh") for _ in range(n))


def documents(spark, texts, labelled=True):
    rows = [(k, text, lang if labelled else None, "ab"[k % 2], len(text or ""), "x", 7, 0.25, -1, None) for k, (text, lang) in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def extras(df):
    return {tuple(r) for r in df.select("block", "size", "score", "uses", "pattern").collect()}


def test_language_stage_keeps_known_languages_and_unlabelled_tables(spark):
    rng = random.Random(1)
    texts = [(prose(rng, lang), lang) for lang in ("en", "de") for _ in range(40)] + [(None, None), ("12 --", "en"), ("", None)]
    for labelled in (True, False):
        kept = corpus_pipeline.with_language(spark, documents(spark, texts, labelled), "")
        assert sorted(r.doc_id for r in kept.collect()) == list(range(80))
        assert extras(kept) == {("x", 7, 0.25, -1, None)}


def test_one_text_repeated_often_teaches_its_language(spark):
    rng = random.Random(2)
    repeated = prose(rng, "de")
    texts = [(prose(rng, "en"), "en") for _ in range(40)] + [(repeated, "de")] * 3000
    assert corpus_pipeline.with_language(spark, documents(spark, texts), "").count() == len(texts)


def test_stages_drop_copies_passages_and_benchmark_texts(spark, scratch):
    rng = random.Random(3)
    plain, passage, item = prose(rng, "en", 200), prose(rng, "en", 55), prose(rng, "de", 30)
    docs = documents(spark, [(plain, "en"), (plain, "en"), (f"{prose(rng, 'en')} {passage}", "en"), (f"{passage} {prose(rng, 'de')}", "de"), (f"So: {item}", "de")])
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [0, 2, 3, 4]
    cut = corpus_pipeline.without_repeats(spark, docs, "")
    assert extras(cut) == {("x", 7, 0.25, -1, None)}
    left = {r.doc_id: r for r in cut.collect()}
    assert sorted(left) == [0, 2, 3, 4] and passage not in left[3].text and left[3].n_chars == len(left[3].text) and left[2].text.endswith(passage)
    assert "n_chars" not in corpus_pipeline.without_repeats(spark, docs.drop("n_chars"), "").columns
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.without_tests(spark, docs, scratch).collect()) == [0, 1, 2, 3]


def test_mix_leaves_columns_alone_and_adds_uses(spark):
    rng = random.Random(4)
    docs = documents(spark, [(prose(rng, "en"), "en") for _ in range(40)])
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.columns == [*docs.columns, "uses_"] and extras(mixed) == {("x", 7, 0.25, -1, None)}
    assert mixed.agg(F.min("uses_")).first()[0] >= 1


def test_pipeline_runs_on_odd_and_empty_tables(spark, odd, scratch):
    assert corpus_pipeline.run(spark, odd).count() > 0
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
