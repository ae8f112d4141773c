"""Corpus jobs on a small made-up corpus."""

from logsieve.plans import corpus


def _folder(spark, tmp_path):
    # Made-up training files; one line repeats across files and one is blank.
    rows = [("error/b.txt", "second file first", True), ("error/b.txt", "shared line", True),
            ("error/a.txt", "shared line", True), ("error/a.txt", "", True),
            ("error/a.txt", "only in a", True), ("pass/z.txt", "passing line", False),
            ("error/phrases.txt", "curated phrase", True)]
    spark.createDataFrame(rows, "source_file string, message string, label boolean") \
        .coalesce(1).write.parquet(str(tmp_path / "corpus_lines.parquet"))
    spark.createDataFrame([("stop", "the"), ("keyword", "error")], "lexicon string, entry string") \
        .write.parquet(str(tmp_path / "lexicon_entries.parquet"))
    return str(tmp_path)


def test_error_corpus_text_file(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    dest = str(tmp_path / "out")
    got = {r.message: (r.first_file, r.n_files, r.copies)
           for r in corpus.dedupe_error_corpus(spark, folder, dest=dest).collect()}
    assert got["shared line"] == ("error/a.txt", 2, 2)
    assert "passing line" not in got
    lines = [r.value for r in spark.read.text(dest).collect()]
    # files in path order (error/a.txt, error/b.txt, error/phrases.txt), then position
    assert lines == ["shared line", "", "only in a", "second file first", "curated phrase"]


def test_corpus_summary_weights(spark, tmp_path):
    r = corpus.corpus_summary(spark, _folder(spark, tmp_path)).first()
    assert (r.total, r.error_lines, r.pass_lines, r.raw_lines) == (86, 85, 1, 6)
    assert r.total == r.error_lines + r.pass_lines
