"""End-to-end pipeline tests on a synthetic corpus with records injected for each filter stage to remove."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.checks import rows
from tests.llm.corpora import make_df, random_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
OTHER_SYLLABLES = ("sk", "jor", "hei", "ål", "wyn")


def write_corpus(spark, data_dir, documents=(), labels=(), benchmark=()):
    conflicting_columns = {
        name: lit("mine") for name in ("score", "rejected", "kept", "spans", "shard")
    }
    make_df(spark, documents, DOCUMENT_SCHEMA).withColumns(
        conflicting_columns
    ).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, benchmark, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_its_target_rows_and_preserves_the_rest(spark, tmp_path):
    rng = random.Random(23)
    clean_texts = [random_text(rng, 200) for _ in range(40)] + [
        random_text(rng, 30_000)
    ]
    question = random_text(rng, 30)
    rejects_by_stage = {
        "toxicity": [
            f"{random_text(rng, 20)} grumbuck {random_text(rng, 20)} grumbuck"
            for _ in range(10)
        ],
        "language_id": [None, "", "12 + 34"],
        "near_dedup": [clean_texts[0], f"{clean_texts[1]} one more"],
        "decontamination": [f"{random_text(rng, 100)} {question.upper()}"],
    }
    texts = [
        *clean_texts,
        f"{random_text(rng, 900)} {question}",
        *(text for rejects in rejects_by_stage.values() for text in rejects),
    ]
    documents = [(i, text, "plain", None, None) for i, text in enumerate(texts)]
    documents += [
        (
            100 + i,
            random_text(rng, 200, OTHER_SYLLABLES),
            "other" if i else None,
            "web",
            1,
        )
        for i in range(10)
    ]
    labels = [
        (i, int(text in rejects_by_stage["toxicity"])) for i, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        spark, tmp_path / "in", [*documents, documents[5]], labels, [(1, question)]
    )
    pieces_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    expected = {
        tuple(row.values())
        for row in rows(spark.read.parquet(f"{data_dir}/documents.parquet"))
    }
    for stage, rejects in rejects_by_stage.items():
        expected = {
            row
            for row in expected
            if row[0] < len(clean_texts) or row[1] not in rejects
        }
        actual = [
            tuple(row.values())
            for row in rows(spark.read.parquet(str(tmp_path / "out" / stage)))
        ]
        assert set(actual) == expected, stage
    assert len(actual) == len(expected)
    completeness_df = pieces_df.groupBy("doc_id").agg(
        (F.sum("length") == F.max("doc_tokens")).alias("whole")
    )
    assert dict(completeness_df.collect()) == {row[0]: True for row in expected}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path))) == []
