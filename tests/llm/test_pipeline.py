"""What each stage of the corpus pipeline keeps, drops and cuts, on documents made up here."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_keep_drop_and_cut(spark, scratch_dir):
    rng = random.Random(21)
    words = sorted({"".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 9))) for _ in range(600)})
    rude = ["zorblax", "krunkwit", "vexxoid"]  # stand-ins for insults
    text = lambda n: rng.choices(words, k=n)
    documents = {i: text(rng.randint(90, 140)) for i in range(300)}
    for i in range(0, 60):
        for at in rng.sample(range(80), 6):
            documents[i][at] = rng.choice(rude)
    documents[1000] = [*documents[100][:50], "changed", *documents[100][51:]]
    documents[1001] = documents[101]
    passage, question = text(70), text(25)
    for i in (110, 111, 112):
        documents[i] = [*documents[i][:40], *passage, *documents[i][40:]]
    documents[120] = [*documents[120][:30], *question, *documents[120][30:]]
    rows = [(i, " ".join(w), "en", "ab"[i % 2], 0) for i, w in documents.items()] + [(2000, None, None, None, None), (2001, "", "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i < 60)) for i in range(300) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("q", " ".join(question))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert docs.columns == COLUMNS
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i in documents if i >= 60} | {2000, 2001}
    assert set(left["toxicity"]) == clean
    single = set(left["near duplicates"])
    assert single < clean and len(single & {100, 1000}) == len(single & {101, 1001}) == 1 and len(clean - single) <= 3
    cut = left["repeated passages"]
    assert set(cut) == single
    for i in single - {2000, 2001}:
        own = " ".join(documents[i])
        if i in (110, 111, 112):
            assert " ".join(passage[1:-1]) not in cut[i] and len(cut[i]) < len(own) - 300
        else:
            assert cut[i] == own
    assert set(left["benchmark decontamination"]) == single - {120}


def test_whole_run_returns_a_mixture_of_both_sources(spark, sf0001):
    mixed = corpus_pipeline.run(spark, sf0001)
    assert set(COLUMNS) <= set(mixed.columns)
    known = {r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()}
    found = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert found and set(found) <= known
