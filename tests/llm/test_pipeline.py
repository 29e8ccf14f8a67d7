"""Test the document-to-token pipeline, per stage and end to end."""

import re
from hashlib import sha256
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

import corpus_pipeline
from candlemill.session import setting
from candlemill.sources.folders import get_shared_dir
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    documents,
    sort_rows,
    make_edge_case_rows,
    read_parquet_rows,
    collect_sorted_tuples,
    split_words,
)
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.support import make_arrow_table


def test_each_stage_processes_previous_stage_output(spark, data_root, tmp_path):
    clean_rows = [
        tuple(r.values())
        for r in read_parquet_rows(data_root / "sf0.001")
        if r["doc_id"] > 99
    ]
    rows = (
        clean_rows
        + make_edge_case_rows()
        + make_document_rows(["1234 ---", clean_rows[0][1]], 1_000)
    )
    outputs = [documents(spark, rows, clashing=True)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, outputs[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        outputs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    identified, deduped, mixed = (
        collect_sorted_tuples(df, "doc_id", "text") for df in outputs[1:4]
    )

    identified_ids = {doc_id for doc_id, _ in identified}
    assert {
        row[0] for row in clean_rows
    } <= identified_ids and identified_ids.isdisjoint({0, 1, 2, 1_000})
    canonical_ids = {
        canonical_id for *_, canonical_id in reference_duplicate_groups(identified)
    }
    assert sort_rows(doc_id for doc_id, _ in deduped) == sort_rows(canonical_ids)
    assert 1_001 in identified_ids - canonical_ids
    n_deduped_words, n_mixed_words = (
        sum(len(split_words(t)) for _, t in stage_rows)
        for stage_rows in (deduped, mixed)
    )
    assert abs(n_mixed_words - 1.5 * n_deduped_words) < 12
    digests = [(doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in mixed]
    assert collect_sorted_tuples(outputs[-1], "doc_id", "decoded_sha256") == sort_rows(
        digests
    )


def test_language_filter_drops_unknown_languages_and_junk_but_keeps_prose(
    spark, data_dir
):
    unsupported_texts = [
        "Это просто пример текста.",
        "这只是一个例子。",
        "هذا مجرد مثال",
        "xqzj kkvw zzzzq",
    ]
    corpus_rows = [tuple(row.values()) for row in read_parquet_rows(data_dir)]
    docs = documents(
        spark, corpus_rows + make_document_rows(unsupported_texts, -10, lang=None)
    )
    identified_ids = collect_sorted_tuples(
        corpus_pipeline.identify_languages(spark, docs, data_dir), "doc_id"
    )
    assert identified_ids == sort_rows(
        row[:1] for row in corpus_rows if any(map(str.isalpha, row[1] or ""))
    )


def test_deduplication_shuffles_text_once(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    deduped_df = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = spark._jvm.PythonSQLUtils.explainString(
            deduped_df._jdf.queryExecution(), "formatted"
        )
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) == 1


def test_run_tokenizes_corpus_restores_config_and_removes_temp_files(spark, data_root):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    input_dir = data_root / "sf0.001"
    with setting(spark, config_key, "12345678"):
        token_rows = corpus_pipeline.run(spark, str(input_dir)).collect()
        assert spark.conf.get(config_key) == "12345678"
    assert not list(Path(urlparse(get_shared_dir(spark)).path).glob("pipeline-*"))
    docs_by_id = {row["doc_id"]: row for row in read_parquet_rows(input_dir)}
    truncated_sources = [
        docs_by_id[row.doc_id]["source"]
        for row in token_rows
        if row.decoded_sha256
        != sha256(docs_by_id[row.doc_id]["text"].encode()).hexdigest()
    ]
    assert len(token_rows) > len(docs_by_id) and len(truncated_sources) == len(
        set(truncated_sources)
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in token_rows)


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
