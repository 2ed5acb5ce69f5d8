"""From raw documents to training tokens: quality rules, exact and near deduplication, mixing, and encoding.

Each stage reads the previous stage's output and writes its own to Parquet, so losing an executor requires
recomputing at most part of one stage. The first stage drops documents with null or empty text, and the second
drops duplicate rows. Extra columns are passed through unchanged until the last stage.

    spark-submit corpus_pipeline.py <folder with documents.parquet and labels.parquet> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from claimloom.llm.bpe import encode_documents
from claimloom.llm.exact_dedup import drop_exact_duplicates
from claimloom.llm.jobs import plan_default_mix, get_default_tokenizer_path
from claimloom.llm.near_dedup import drop_near_duplicates
from claimloom.llm.quality import drop_low_quality, learn_quality_rules
from claimloom.session import build_session, new_scratch_path
from claimloom.sources.warehouse import open_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the labels."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, open_tables(spark, sf_dir)["labels"])
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on five-word shingles), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target weight."""
    return plan_default_mix(docs).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and a SHA-256 of the decoded text, so consumers can verify their decoding."""
    encoded = encode_documents(docs, get_default_tokenizer_path(), with_decoded=True)
    return encoded.selectExpr(
        "doc_id", "n_tokens", "token_ids", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, and return the tokens.

    Each stage is written to ``<output_dir>/<stage>``. ``output_dir`` defaults to a new path in shared scratch storage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = open_tables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("sf_dir", metavar="tables")
    parser.add_argument("output_dir", metavar="output")
    run(build_session("corpus-pipeline"), **vars(parser.parse_args()))
