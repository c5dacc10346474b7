"""Corpus pipeline from raw documents to token ids: quality and language filters, deduplication, mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm import jobs, language, mixing, quality, simhash, tables
from offblock.llm.batches import configure_arrow_batch_size
from offblock.llm.pieces import PieceModel
from offblock.sources.scratch import materialize_stages


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score, using a classifier fitted on the corpus's labelled documents."""
    configure_arrow_batch_size(spark)
    model = jobs.fit_quality_model(
        *(tables.read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return docs.filter(model.score("text") >= quality.THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language is one of the corpus languages."""
    profiles = language.fit(tables.read_table(spark, sf_dir, "documents"))
    return language.filter_by_language(docs, profiles, address="source")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source according to its weight. Copies of a document share its id."""
    return mixing.mix_documents(docs, jobs.RECIPE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode to the exact original text."""
    configure_arrow_batch_size(spark)
    round_trip_df = docs.select(
        "doc_id", "source", "text", PieceModel().round_trip("text").alias("trip")
    )
    encoded_df = round_trip_df.select("doc_id", "source", "text", "trip.*")
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    n_tokens = F.size("ids").cast("long")
    return encoded_df.select(
        "doc_id",
        "source",
        "ids",
        n_tokens.alias("n_tokens"),
        is_lossless.alias("is_lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the corpus documents, materializing each stage's output for the next."""
    documents = spark.read.parquet(tables.get_table_path(sf_dir, "documents"))
    return materialize_stages(
        documents,
        [lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES],
    )
