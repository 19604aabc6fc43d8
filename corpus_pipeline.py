"""Pipeline that turns raw documents into the token ids of a clean training corpus.

Each stage takes the session, the previous stage's output, and the input table directory, which it uses to train its
model or load the benchmark. All stages but the last are filters that preserve the input schema. Every stage processes
long texts without truncation, returns an empty DataFrame for empty input, and accepts extra columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mulewatch.llm import (
    decontamination,
    jaccard_join,
    language_id,
    sentence_pieces,
    toxicity,
)
from mulewatch.llm.queries import (
    PIECE_VOCABULARY_FILE,
    read_table,
    train_toxicity_model,
    with_piece_checksums,
)
from mulewatch.llm.segments import get_vocabulary_path
from mulewatch.sources.scratch import materialize, materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.5 or higher. Null and empty texts count as non-toxic.

    Rows are scored independently, so duplicate rows and null ids get no special handling.
    """
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters (including null texts) or no confidently identified language."""
    model = language_id.train_language_model(
        read_table(spark, sf_dir, "documents"),
        get_vocabulary_path(PIECE_VOCABULARY_FILE),
    )
    return language_id.filter_by_language(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact and near duplicates.

    The similarity threshold of 0.8 is inclusive. Texts without words, including nulls, never match.
    """
    return jaccard_join.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited.

    Null and empty texts are kept. Rows are checked independently, so duplicates and null ids get no special handling.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with checksums of the ids and of the decoded text.

    Null and empty texts produce no tokens. All rows are kept, including duplicates and null ids; extra columns are not.
    """
    return with_piece_checksums(
        sentence_pieces.encode_documents(
            docs, get_vocabulary_path(PIECE_VOCABULARY_FILE)
        )
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


@materialized
def _through_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    return _through_stages(read_table(spark, sf_dir, "documents"), sf_dir)
