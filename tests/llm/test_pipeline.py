"""The stages from raw documents to a training mix, on small rows made up for the tests."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def folder(spark, tmp_path):
    items = [(1, "yes"), (2, " ".join(f"b{i}" for i in range(12)))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_documents_without_an_id_of_their_own_stay(spark, folder):
    texts = [" ".join(f"{c}{i}" for i in range(20)) for c in "pqrst"]
    rows = [(None, texts[0], "s"), (None, texts[1], "s"), (7, texts[2], "s"), (7, texts[3], "s"), (8, texts[4], "s")]
    copies = [(None, texts[4], "s"), (9, texts[4], "s")]
    docs = spark.createDataFrame(rows + copies, SCHEMA)
    for step in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_benchmark_texts, corpus_pipeline.mix_to_weights):
        docs = step(spark, docs, folder)
        assert sorted(map(str, (tuple(r)[:3] for r in docs.collect()))) == sorted(map(str, rows))


def test_a_short_benchmark_item_drops_only_texts_that_consist_of_it(spark, folder):
    passage = " ".join(f"b{i}" for i in range(1, 11))
    rows = [(1, "they said yes and went home", "s"), (2, "Yes!", "s"), (3, "long " * 50 + passage, "s"), (4, passage[:-4], "s"), (5, None, "s")]
    kept = corpus_pipeline.drop_benchmark_texts(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5]


def test_all_stages_run_on_odd_columns_and_empty_tables(spark, folder, tmp_path):
    good, bad = (lambda i: " ".join(f"{w}{i}" for w in "the cat sat on a mat near its own door".split())), (lambda i: f"!! {i} !! buy !! now !! " * 5)
    rows = [(i, good(i) if i % 2 else bad(i), "s", i, 2 * i, 3 * i, "c") for i in range(60)] + [(61, good(1), "s", 61, 122, 183, "c"), (None, None, None, None, None, None, None)]
    schema = SCHEMA + ", _row long, _score long, row long, copies string"
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    for name, kept in (("some", rows), ("none", [])):
        home = str(tmp_path / name)
        spark.createDataFrame(kept, schema).write.parquet(f"{home}/documents.parquet")
        labels.write.parquet(f"{home}/labels.parquet")
        spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{home}/benchmark.parquet")
        got = corpus_pipeline.run(spark, home)
        assert got.columns == ["doc_id", "text", "source", "_row", "_score", "row", "copies"]
        ids = {r.doc_id for r in got.collect()}
        assert (not ids) if name == "none" else ids and all(i % 2 for i in ids if i is not None) and 61 not in ids
        assert all((r._row, r._score, r["row"]) == (r.doc_id, 2 * r.doc_id, 3 * r.doc_id) for r in got.where("doc_id IS NOT NULL").collect())


def test_rows_of_a_stored_table_are_not_stored_again(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    for docs, again in ((stored, False), (stored.crossJoin(spark.range(2).toDF("n")), True), (spark.range(3), True)):
        keyed, key = corpus_pipeline.with_row_keys(docs)
        assert keyed.select(key).distinct().count() == docs.count()
        assert (set(keyed.inputFiles()) != set(docs.inputFiles())) == again
