"""End-to-end tests of all five stages on synthetic cases. The toxic term is a nonsense word."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.failing_tasks import run_with_failures
from tests.llm.support import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import append_parquet_file, assert_same_rows, create_df, collect_rows
from tillroll.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

FOOTER = generate_text(12, "footer")
PASSAGE = generate_text(60, "passage")
ARTICLE = generate_text(300, "article")
TEXTS = {
    **{n: generate_text(80, n) + " snarg snarg" * (n % 5 == 0) for n in range(100)},
    100: f"{generate_text(50, 100)}\n{FOOTER}",
    101: f"{replace_random_words(FOOTER, 1, 1)}\n{generate_text(50, 101)}",
    102: FOOTER,
    103: ARTICLE,
    # The line breaks differ, so only document-level deduplication catches this near-duplicate.
    104: replace_random_words(ARTICLE, 1, 1).replace("u ", "u\n", 20),
    105: f"{generate_text(90, 105)} ({PASSAGE})",
    106: f"[{PASSAGE}] {generate_text(90, 106)}",
    107: None,
    108: "",
    109: generate_text(120_000, "long"),
}


def make_document(doc_id, text):
    return doc_id, text, None, "made up", None if text is None else len(text)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [*TEXTS.items(), (1, TEXTS[1]), (None, "no id")]
    append_parquet_file(
        data_dir / "documents.parquet",
        [make_document(*row) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    append_parquet_file(
        data_dir / "labels.parquet",
        [(n, 1, int(n % 5 == 0)) for n in range(80)],
        LABELS_SCHEMA,
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(
    spark, folder, tmp_path, own_scratch
):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet"), "row cut class_id toxic"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
        rows = collect_rows(docs)
        assert docs.dtypes == input_dtypes and all(
            row[:5] == make_document(*row[:2]) for row in rows
        )
        stage_outputs.append({row[0]: row[1] for row in rows})
    after_toxicity, after_line_dedup, after_near_dedup, after_passage_dedup = (
        stage_outputs
    )

    expected = {n: text for n, text in TEXTS.items() if n >= 100 or n % 5}
    assert after_toxicity == {**expected, None: "no id"}
    del expected[102], expected[104], after_line_dedup[104]
    expected[101] = generate_text(50, 101)
    assert after_line_dedup == after_near_dedup == expected
    expected.update(
        {105: f"{generate_text(90, 105)} ()", 106: f"[] {generate_text(90, 106)}"}
    )
    assert after_passage_dedup == expected

    packed = corpus_pipeline.pack(spark, docs, folder).toArrow()
    assert set(packed["doc_id"].to_pylist()) == expected.keys()
    corpus_pipeline.main([folder, str(tmp_path / "packed")])
    written_df = spark.read.parquet(str(tmp_path / "packed"))
    assert_same_rows(written_df.select(packed.column_names), packed)


def test_task_retries_do_not_change_output(spark, folder):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        future = pool.submit(run_with_failures, folder)
        expected = corpus_pipeline.run(spark, folder).toArrow()
    sequences, retry_count = future.result()
    assert retry_count >= len(corpus_pipeline.STAGES)
    assert_same_rows(sequences, expected)


def test_interrupted_job_resumes_unless_input_changed(
    spark, tmp_path, monkeypatch, own_scratch
):
    append_parquet_file(
        tmp_path / "documents.parquet",
        [make_document(n, "a") for n in range(3)],
        DOCUMENTS_SCHEMA,
    )
    append_parquet_file(tmp_path / "labels.parquet", [], LABELS_SCHEMA)
    data_dir = str(tmp_path)
    work_dir = str(tmp_path / "work")
    output_dir = str(tmp_path / "packed")
    calls = []

    def drop_first(spark, docs, sf_dir):
        calls.append("drop")
        return docs.filter("doc_id > 0")

    def fail_while_writing(spark, docs, sf_dir):
        return docs.withColumn(
            "text", F.raise_error("stopped by the test").cast("string")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", drop_first), ("b", fail_while_writing)]
    )
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.resume(spark, data_dir, work_dir)
    corpus_pipeline.STAGES[1] = ("b", corpus_pipeline.pack)
    corpus_pipeline.main([data_dir, output_dir, "--work-dir", work_dir])
    assert_same_rows(spark.read.parquet(output_dir).select("doc_id"), [(1,), (2,)])
    assert calls == ["drop"]

    append_parquet_file(
        tmp_path / "documents.parquet", [make_document(3, "a")], DOCUMENTS_SCHEMA
    )
    rerun_df = corpus_pipeline.resume(spark, data_dir, work_dir)
    assert_same_rows(rerun_df.select("doc_id"), [(1,), (2,), (3,)])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_accepts_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        collect_rows(stage(spark, create_df(spark, [], DOCUMENTS_SCHEMA), folder)) == []
    )
