"""The corpus stages on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    vocab = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]
    words = lambda n: " ".join(rng.choices(vocab, k=n))
    clean = [(i, words(80), f"s{i % 3}") for i in range(60)]
    item = words(30)
    rows = [*clean, (100, clean[4][1], "s0"), (101, clean[4][1], "s0"), (102, words(40) + " " + item + ".", "s1"),
            (103, "too short", "s1"), (104, None, None)]
    root = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "source"]
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{*range(60), 100, 101, 102}, {*range(60), 102}, {*range(60)}]
    out = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in out} <= {*range(60)} and len(out) >= 50
    assert [r.start for r in sorted(out, key=lambda r: r.start)][0] == 0


def test_first_copies_with_missing_and_shared_ids(spark):
    rng = random.Random(12)
    words = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60))
    a, b, c, d, e = (words() for _ in range(5))
    rows = [(None, a), (None, a), (None, b), (None, c), (3, c), (9, c), (7, d), (7, e), (7, e), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text or "") for r in corpus_pipeline.keep_first_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(None, a), (None, b), (3, c), (7, d), (7, e), (None, "")], key=str)


def test_only_documents_with_the_item_are_leaks(spark, tmp_path):
    item = "the quick answer to this question is forty two"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"see: {item}"), (None, "clean"), (None, None), (4, f"{item}!"), (4, "clean too"), (5, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([rows[i] for i in (1, 2, 4, 5)], key=str)


def test_token_files_keep_the_training_order(spark, tmp_path):
    rng = random.Random(13)
    rows = [(i, " ".join(["word"] * rng.randint(1, 40)), f"s{i % 3}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "")
    expected = [r.doc_id for r in mixed.collect()]
    mixed.write.parquet(f"{tmp_path}/mixed")
    out = corpus_pipeline.pack(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").collect()
    assert [r.doc_id for r in sorted(out, key=lambda r: r.start)] == expected != sorted(expected)
