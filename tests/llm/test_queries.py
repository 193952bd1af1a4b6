"""Every whole-table query runs on tables with nulls and repeated rows."""

import os

import pytest

import corpus_pipeline
from riskframe.llm import queries
from riskframe.llm.line_runs import delete_copied_runs

ONE_ROW_EACH = [queries.fingerprint_document_versions, queries.judge_document_quality, queries.group_near_duplicates,
                queries.delete_copied_line_runs, queries.score_document_texts]


@pytest.mark.parametrize("query", ONE_ROW_EACH, ids=lambda q: q.__name__)
def test_one_row_for_each_document(spark, odd_dir, query):
    ids = sorted(r[0] for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id").collect())
    assert sorted(r["doc_id"] for r in query(spark, odd_dir).select("doc_id").collect()) == ids


@pytest.mark.parametrize("query", [queries.judge_page_addresses, queries.extract_page_texts], ids=lambda q: q.__name__)
def test_one_row_for_each_page(spark, odd_dir, query):
    assert query(spark, odd_dir).count() == spark.read.parquet(os.path.join(odd_dir, "pages.parquet")).count()


def test_pipeline_stages_keep_the_columns(spark, sf_dir):
    docs = raw = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_dir).checkpoint()
        assert docs.columns == raw.columns and docs.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir).count() >= docs.count()


def test_pipeline_tells_documents_without_or_with_shared_ids_apart(spark, frame):
    # texts made up for the test: different words for each, long enough for the quality rules
    good = [" ".join(f"w{i}x{j}" for j in range(80)) for i in range(4)]
    rows = [(None, good[0], "a", 1), (None, good[1], "a", 1), (7, good[2], "a", 1), (7, "short", "a", 1),
            (8, good[3], "a", 1), (8, good[3], "a", 1), (None, good[3], "a", 1)]
    docs = frame(rows, "doc_id long, text string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality rules"](spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted([*good, good[3], good[3]])
    single = stages["near-duplicates"](spark, kept, "")
    assert sorted(r["text"] for r in single.collect()) == sorted(good)


def test_pipeline_stages_on_empty_tables_and_clashing_columns(frame):
    schema = "doc_id long, text string, source string, n_chars long, key string, Copy int, Deleted_Lines int"
    text = " ".join(f"w{j}" for j in range(80))  # made up, long enough for the quality rules
    docs = frame([(1, text, "a", 1, "kept", 7, 8)], schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(docs.sparkSession, docs.limit(0), "").count() == 0
        if name != "source mixing":  # draws the only document any number of times
            docs = stage(docs.sparkSession, docs, "").checkpoint()
        assert [tuple(r)[4:] for r in docs.collect()] == [("kept", 7, 8)] and docs.columns[4:] == ["key", "Copy", "Deleted_Lines"]


def test_line_runs_of_documents_without_an_id(spark, frame):
    passage = "\n".join(" ".join(f"v{i}x{j}" for j in range(10)) for i in range(7))
    docs = frame([(None, passage + "\nfirst"), (3, passage + "\nsecond")], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in delete_copied_runs(docs).collect()}
    assert found == {None: passage + "\nfirst", 3: "second"}
