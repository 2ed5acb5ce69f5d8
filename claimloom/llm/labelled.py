"""Size-limited samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.text import select_id_and_text


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id``, boolean ``label`` and ``text`` using a seeded hash.

    ``labels`` has ``doc_id`` and a 0/1 column named by ``label_col``. Rows with a null in either are dropped, and
    conflicting labels resolve to 1. If an id has multiple texts, the last in code-point order is used. The
    sampled ids are broadcast, so only the sampled texts are shuffled.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = sampled_labels.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(max_examples)
    examples = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
