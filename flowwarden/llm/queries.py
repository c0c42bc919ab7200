"""Queries that run each operator on the full tables in a data directory and return compact summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from flowwarden.llm import (
    decontamination,
    language_id,
    language_model,
    near_duplicates,
    packing,
    quality,
    sharding,
    toxicity,
    toxicity_fitting,
    warc,
)
from flowwarden.llm.samples import in_fold
from flowwarden.llm.tables import read_corpus_table
from flowwarden.llm.tokenizing import resolve_tokenizer_path
from flowwarden.session import scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and hash the matched item ids."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each piece with a checksum of its token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_doc_id",
        "relevance",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = toxicity_fitting.fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        size("matches").alias("n_matches"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a word-bigram Jaccard similarity of at least 0.8, and mark one per group as kept."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicates.find_near_duplicates(
        documents, near_duplicates.Forest(shingle_words=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents when fitting the dictionaries."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = language_id.identify_language(
        documents, language_id.fit_dictionaries(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, holding out one seventh of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = language_model.fit_language_model(documents.filter(~held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return language_model.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base check and the rules learned from the quality labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    rules = quality.fit_decision_list(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.evaluate_quality(documents, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rule"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to eight shards of nearly equal byte size, with identical texts in the same shard."""
    manifest = sharding.shard_manifest(
        read_corpus_table(spark, data_dir, "documents"), shards=8
    )
    # Byte-balanced assignments are not stable when the shard count changes, so `grown_shard` is null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back with the fault-tolerant reader, and summarize each intact record."""
    output_dir = archive_dir or scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir).filter(col("damage").isNull())
    return records.select(
        col("fields")["page-id"].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("fields")["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )
