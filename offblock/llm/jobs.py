"""Jobs that each apply one operator to a full table in a corpus directory. See :mod:`offblock.llm.tables`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm import (
    chat,
    digests,
    extraction,
    kd_search,
    language,
    lm_scoring,
    mixing,
    quality,
    simhash,
)
from offblock.llm.batches import configure_arrow_batch_size
from offblock.llm.pieces import PieceModel
from offblock.llm.tables import read_table
from offblock.operators.sizes import broadcast_if_small
from offblock.sources.scratch import materialize

# Target 1.5 times the corpus size, upsampling each source by at most 2x.
RECIPE = mixing.MixConfig(weights=(3, 1, 2), budget=1.5, max_rate=2)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Assignment is deterministic, and null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_quality_model(
    documents_df: DataFrame, labels_df: DataFrame
) -> quality.QualityModel:
    """Train on the labelled documents, excluding the third that :func:`quality_scores` marks as held out."""
    train_labels_df = (
        labels_df.filter(~in_fold(3, 1)).select("doc_id", "quality").distinct()
    )
    train_df = documents_df.select("doc_id", "text").join(
        broadcast_if_small(train_labels_df), "doc_id"
    )
    return quality.fit(materialize(train_df, "labelled-documents"))


def sentencepiece_round_trip(
    spark: SparkSession, data: str, *, model: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    configure_arrow_batch_size(spark)
    documents_df = read_table(spark, data, "documents")
    encoded_df = documents_df.select(
        "doc_id", PieceModel(model).round_trip("text").alias("trip")
    ).select("doc_id", "trip.*")
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_conversations(spark: SparkSession, data: str) -> DataFrame:
    """Format each conversation as training text, with the spans that serve as training targets."""
    return chat.format_conversations(read_table(spark, data, "conversations"))


def document_digests(spark: SparkSession, data: str) -> DataFrame:
    """Compute a fingerprint for each document that can later be used to match edited versions of it."""
    return read_table(spark, data, "documents").select(
        "doc_id", digests.compute_digest("text").alias("fingerprint")
    )


def simhash_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its connected component of near duplicates."""
    groups_df = simhash.find_near_duplicate_groups(read_table(spark, data, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def main_texts(spark: SparkSession, data: str) -> DataFrame:
    """Extract the main text of each web page, along with the id of the page it was diffed against."""
    extracted_df = extraction.extract_main_text(read_table(spark, data, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "partner_id", "shared_lines"
    )


def language_model_scores(
    spark: SparkSession, data: str, *, model: str | None = None
) -> DataFrame:
    """Score each document with self-attention and word-frequency models, both trained on six of seven folds."""
    return lm_scoring.score_documents(
        read_table(spark, data, "documents"), PieceModel(model), in_fold(7, 2)
    )


def source_mix(
    spark: SparkSession, data: str, *, recipe: mixing.MixConfig = RECIPE
) -> DataFrame:
    """Mix sources per ``recipe`` and report each document's word count (``size``) and words sampled (``taken``)."""
    documents_df = read_table(spark, data, "documents").withColumn(
        "size", mixing.word_count("text")
    )
    copies_df = mixing.with_sampled_copies(documents_df, recipe).select(
        "doc_id", "size", "source", "mix.*"
    )
    # The index of a document's last copy gives the number emitted, so counting copies needs no shuffle.
    last_copies_df = copies_df.filter("copy IS NULL OR copy = copies - 1")
    sampled_words_expr = "zeroifnull(copy + 1) * size AS taken"
    return last_copies_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words_expr,
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the labels, a third of which are held out."""
    documents_df = read_table(spark, data, "documents")
    model = fit_quality_model(documents_df, read_table(spark, data, "labels"))
    scored_df = documents_df.select(
        "doc_id", in_fold(3, 1).alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def languages(spark: SparkSession, data: str) -> DataFrame:
    """Identify the language of each web page and document, using profiles trained on the documents.

    Each row has either a ``page_id`` or a ``doc_id``. Documents have no markup, and their source is used as the host.
    """
    documents_df = read_table(spark, data, "documents")
    pages_df = read_table(spark, data, "pages")
    profiles = language.fit(documents_df)
    pages_with_declared_df = pages_df.withColumn(
        "declared", language.extract_declared_language("html")
    )
    page_languages_df = language.identify_language(
        pages_with_declared_df,
        profiles,
        language.extract_visible_text("html"),
        address="url",
        declared="declared",
    )
    document_languages_df = language.identify_language(
        documents_df, profiles, address="source"
    )
    combined_df = document_languages_df.unionByName(
        page_languages_df, allowMissingColumns=True
    )
    return combined_df.select(
        "doc_id", "page_id", "identified.language", "identified.confidence", "declared"
    )


def nearest_embeddings(
    spark: SparkSession, data: str, *, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` other embeddings by inner product for every ``query_step``-th id, quantizing to 1/64."""
    embeddings_df = read_table(spark, data, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", kd_search.quantize("embedding", 64).alias("vector")
    )
    return kd_search.top_inner_products(
        vectors_df, vectors_df.filter(F.col("vec_id") % query_step == 0), k
    )
