"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the data directory containing the `labels` and
`benchmark` tables. All stages except the last only filter rows and preserve the input schema.
Empty input produces empty output. Null and blank texts are dropped during language identification,
and duplicate rows during deduplication.
"""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.llm.decontamination import drop_contaminated
from flowwarden.llm.language_id import drop_unidentified, fit_dictionaries
from flowwarden.llm.near_duplicates import drop_near_duplicates
from flowwarden.llm.packing import pack_documents
from flowwarden.llm.queries import END_ID, PACKING_TOKENIZER
from flowwarden.llm.tables import read_corpus_table
from flowwarden.llm.tokenizing import resolve_tokenizer_path
from flowwarden.llm.toxicity import drop_toxic
from flowwarden.llm.toxicity_fitting import fit_toxicity
from flowwarden.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a lexicon fitted on the toxicity labels. Keep all if there are no labels."""
    return drop_toxic(
        docs, fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have no clear best match among the corpus languages."""
    return drop_unidentified(docs, fit_dictionaries(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized chunks and pack related texts into 2048-token sequences."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the packed chunks. Each writes a new directory named after it."""
    output_root = output_dir or scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_root}/{name}")
    return docs
