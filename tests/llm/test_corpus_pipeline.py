from __future__ import annotations

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from mulewatch.llm.queries import read_table, toxicity_grades
from mulewatch.sources.scratch import materialize
from tests.llm.corpora import documents, sort_rows


def test_each_stage_drops_expected_rows(spark, medium_dir):
    labelled_df = read_table(spark, medium_dir, "documents").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    source_rows = (
        labelled_df.filter("lang = 'en' AND quality = 1 AND n_chars > 2000")
        .orderBy("doc_id")
        .collect()
    )
    benchmark_texts = [
        row.text for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    # Taking every other word in reverse preserves a non-toxic text's language but avoids overlap with the benchmark.
    clean_texts = [
        " ".join(row.text.split()[::-2]) for row in source_rows if not row.toxic
    ]
    valid_rows = [
        (10, clean_texts[0]),
        (11, clean_texts[5]),
        (None, clean_texts[10]),
        (12, " ".join([clean_texts[15]] * 1_500)),
    ]
    rows_to_drop = {
        "toxicity": [(1, next(row.text for row in source_rows if row.toxic))],
        "language_id": [(2, None), (3, ""), (4, "12 34 !!"), (None, None)],
        "near_duplicates": [
            (20, clean_texts[0]),
            (21, f"{clean_texts[0]} and"),
            (11, clean_texts[5]),
            (None, clean_texts[5]),
        ],
        "decontamination": [
            (5, f"{clean_texts[20]} {benchmark_texts[0]} {clean_texts[25]}")
        ],
    }
    docs = documents(
        spark, [*valid_rows, *sum(rows_to_drop.values(), [])], "lang", "source"
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_df = docs
        docs = materialize(stage(spark, docs, medium_dir))
        del rows_to_drop[name]
        assert docs.dtypes == input_df.dtypes
        assert sort_rows(docs.select("doc_id", "text").collect()) == sort_rows(
            [*valid_rows, *sum(rows_to_drop.values(), [])]
        ), name
    encoded_df = tokenize(spark, docs, medium_dir).selectExpr(
        "doc_id", "n_tokens = size(ids) AND n_tokens > 0"
    )
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (doc_id, True) for doc_id, _ in valid_rows
    )


def test_pipeline_filters_and_tokenizes_corpus(spark, medium_dir, piece_vocabulary):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    toxic_ids = {
        row.doc_id
        for row in toxicity_grades(spark, medium_dir).filter("toxic").collect()
    }
    benchmark_texts = [
        row.text for row in read_table(spark, medium_dir, "benchmark").collect()
    ]
    tokens_by_doc = dict(
        corpus_pipeline.run(spark, medium_dir).select("doc_id", "ids").collect()
    )
    output_texts = [texts[doc_id] for doc_id in tokens_by_doc]
    assert (
        len(set(output_texts)) == len(output_texts) > 0.7 * len(texts)
        and toxic_ids
        and toxic_ids.isdisjoint(tokens_by_doc)
    )
    assert not any(
        benchmark_text in text
        for text in output_texts
        for benchmark_text in benchmark_texts
    )
    assert list(tokens_by_doc.values()) == SentencePieceProcessor(
        model_file=piece_vocabulary
    ).encode(output_texts)


def test_empty_tables_pass_through_all_stages(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
