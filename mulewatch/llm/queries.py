"""Predefined corpus jobs. Each takes a SparkSession and a directory containing one ``NAME.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Vocabularies are read from ``tokenizer_dir``, which defaults to the directory set in
``TOKENIZER_DIR``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mulewatch.functions.frames import with_sql_columns
from mulewatch.llm import (
    alignment,
    decontamination,
    fixity,
    jaccard_join,
    kneser_ney,
    language_id,
    personal_data,
    ppm,
    resampling,
    sentence_pieces,
    toxicity,
    winnowing,
)
from mulewatch.llm.neighbours import with_next_text
from mulewatch.llm.segments import get_vocabulary_path
from mulewatch.llm.token_files import read_token_files, write_token_files
from mulewatch.llm.warc import write_archives
from mulewatch.llm.word_baseline import compute_baseline_scores
from mulewatch.sources.scratch import new_scratch_path

BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
EOS_ID = 2
RESAMPLING_SEED = 2024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def token_stream(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to Simple-8b token files, then read back each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokens_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        docs,
        tokens_dir,
        get_vocabulary_path(BYTE_VOCABULARY_FILE, tokenizer_dir),
        EOS_ID,
    )
    return read_token_files(spark, tokens_dir).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its group of exact and near duplicates."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a harmless/mild/severe classifier. Labels are binary, so toxic documents are split by intensity."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return toxicity.train_toxicity(
        read_table(spark, data_dir, "documents"), labels, split_flags_into=2
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic, and its severity."""
    return toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )


def compression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all texts, ASCII lower-cased, with a PPM model and a word baseline trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(5, 1)
    train_docs = docs.filter(~is_held_out)
    ppm_scores = ppm.score_documents(docs, ppm.train_ppm(train_docs, lower_case=True))
    baseline_scores = compute_baseline_scores(docs, train_docs)
    joined = baseline_scores.join(
        ppm_scores.withColumnRenamed("doc_id", "scored_id"),
        F.expr("doc_id <=> scored_id"),
    )
    score = F.col("log10_probability").alias("score")
    return joined.select(
        "doc_id",
        is_held_out.alias("held_out"),
        *baseline_scores.columns[1:],
        score,
        "n_bytes",
        "code_bits",
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the 10% of documents in each language that are least similar to those labelled high quality."""
    docs = read_table(spark, data_dir, "documents")
    trusted_docs = kneser_ney.select_trusted_texts(
        docs, read_table(spark, data_dir, "labels").filter("quality = 1")
    )
    return kneser_ney.classify_quality(docs, kneser_ney.train_kneser_ney(trusted_docs))


def languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(4, 2)
    model = language_id.train_language_model(
        docs.filter(~is_held_out),
        get_vocabulary_path(PIECE_VOCABULARY_FILE, tokenizer_dir),
    )
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains, either verbatim or lightly edited."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def fingerprint_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each text and compare its similarity to a half-edited copy and to an unrelated text.

    The unrelated text comes from the next document, and the edited copy has its second half replaced by the start of
    that text. Null texts are treated as empty, two empty texts count as identical, and long texts are not truncated.
    All rows are preserved; see ``with_next_text`` for how duplicate and null ids are paired. Empty input gives an empty
    result, and other columns are ignored.
    """
    texts = with_sql_columns(
        with_next_text(read_table(spark, data_dir, "documents")),
        n_chars="bigint(length(text))",
    )
    texts = with_sql_columns(
        texts,
        edited="concat(left(text, int(n_chars - n_chars DIV 2)), left(next, int(n_chars DIV 2)))",
    )
    with_checksum = with_sql_columns(texts, edited_sha256="sha2(edited, 256)")
    passthrough_cols = ["doc_id", "n_chars", "edited_sha256"]
    fingerprints = winnowing.fingerprint_documents(
        with_checksum, ["text", "edited", "next"], keep=passthrough_cols
    )
    return fingerprints.select(
        *passthrough_cols,
        winnowing.format_fingerprint(fingerprints["text"]).alias("fingerprint"),
        winnowing.format_fingerprint(fingerprints["edited"]).alias(
            "edited_fingerprint"
        ),
        winnowing.jaccard_similarity(
            fingerprints["text"], fingerprints["edited"]
        ).alias("near_edited"),
        winnowing.jaccard_similarity(fingerprints["text"], fingerprints["next"]).alias(
            "near_next"
        ),
        fingerprints["text"]["positions"].alias("positions"),
    )


def audited_archives(
    spark: SparkSession,
    data_dir: str,
    captured_at: datetime,
    replicate: Callable[[DataFrame, str], Mapping[str, str]],
) -> DataFrame:
    """Archive and replicate all pages, then report whether each record is intact in every replica.

    ``replicate`` takes the catalog and the primary archive directory, and returns a mapping from replica name to
    directory.
    """
    primary_dir = new_scratch_path(spark, "archives")
    catalog = write_archives(
        read_table(spark, data_dir, "pages"), primary_dir, captured_at
    )
    replicas = {"primary": primary_dir, **replicate(catalog, primary_dir)}
    return fixity.build_record_report(catalog, fixity.audit_replicas(catalog, replicas))


def with_piece_checksums(encoded_docs: DataFrame) -> DataFrame:
    """Add the token count and checksums of the token ids and decoded text, and drop the decoded text."""
    return encoded_docs.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the SentencePiece vocabulary, and return checksums of both outputs."""
    docs = read_table(spark, data_dir, "documents")
    model_file = get_vocabulary_path(PIECE_VOCABULARY_FILE, tokenizer_dir)
    return with_piece_checksums(
        sentence_pieces.encode_documents(docs, model_file)
    ).drop("ids")


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by how closely its words match the benchmark's, and draw a 10% weighted sample."""
    docs = read_table(spark, data_dir, "documents")
    target = read_table(spark, data_dir, "benchmark")
    return resampling.resample(docs, target, seed=RESAMPLING_SEED).drop("n_words")


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how common its links are in the corpus."""
    vocabulary_paths = (
        get_vocabulary_path(name, tokenizer_dir)
        for name in (BYTE_VOCABULARY_FILE, PIECE_VOCABULARY_FILE)
    )
    count_cols = ["n_a", "n_b", "n_groups"]
    docs = read_table(spark, data_dir, "documents")
    aligned = alignment.align_documents(
        docs, *vocabulary_paths, outputs=[*count_cols, "groups_sha256", "packed_links"]
    )
    return alignment.compute_link_agreement(aligned).select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated identifiers by kind, and list all spans, including obfuscated ones."""

    def format_spans_sql(findings_col: str) -> str:
        return f"array_join(transform({findings_col}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    findings = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    kinds = personal_data.DETECTORS
    return with_sql_columns(
        findings, plain="filter(findings, found -> NOT found.disguised)"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, found -> found.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('findings')} AS spans",
    )
