"""Jobs that run the operators with production settings on a source with ``documents`` and ``labels`` tables.

Each job returns one narrow row per document, with digests instead of full text, so runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.bpe import encode_documents
from claimloom.llm.class_model import score_documents, train_class_model
from claimloom.llm.exact_dedup import content_hash, find_exact_duplicates
from claimloom.llm.mixing import MixPlan, plan_mix, round_robin_weights
from claimloom.llm.near_dedup import find_near_duplicates
from claimloom.llm.quality import evaluate_quality, learn_quality_rules
from claimloom.llm.secret_scan import BASE_DETECTORS, FURTHER_DETECTORS, scan_secrets
from claimloom.llm.sharding import shuffle_into_shards
from claimloom.llm.text import assign_fold, null_to_empty, word_count
from claimloom.llm.toxicity import score_toxicity, train_toxicity
from claimloom.operators.joins import lookup_join
from claimloom.session import checkpoint
from claimloom.sources.warehouse import Source, open_tables

TOKENIZER_FILE = "word_bpe_49k.json"


def get_default_tokenizer_path() -> str:
    """Return the default tokenizer's path, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def plan_default_mix(docs: DataFrame, size: Column | None = None) -> MixPlan:
    """Plan a mix of 1.5x the word count, capped at two epochs, cycling weights 5, 2, 1 over sources in name order."""
    return plan_mix(
        docs, round_robin_weights(5, 2, 1), volume=1.5, max_epochs=2, size=size
    )


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the word count ``taken`` from each document by the default mix, with its source's size and ``target``."""
    docs = open_tables(spark, source)["documents"]
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mix = plan_default_mix(doc_sizes, F.col("size"))
    return lookup_join(
        mix.draws(doc_sizes), mix.summary(), "source", null_safe=True
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(drawn_for) AS taken",
        "source",
    )


def toxicity_scores(
    spark: SparkSession, source: Source, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity. A third of the ids are ``held_out`` from training for evaluation."""
    tables = open_tables(spark, source)
    held_out = assign_fold("doc_id", 3) == 1
    model = train_toxicity(tables["documents"], tables["labels"].filter(~held_out))
    predicted = (F.col("score") >= threshold).cast("int")
    return score_toxicity(tables["documents"], model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_offending",
        "worst_word",
    )


def secret_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's ``spans`` to redact, as ``kind:start:end``, with counts of live and example findings.

    Each document is treated as a repository owned by its source. Base detector findings are always reported,
    counted and hashed into ``base_sha256``. Looser matches are added if ownership suggests they may be live.
    """
    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    all_kinds = F.lit(base_kinds + [detector.kind for detector in FURTHER_DETECTORS])

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def to_sortable_span(finding: Column) -> Column:
        span = F.concat_ws(":", finding["kind"], finding["start"], finding["end"])
        return F.struct(
            finding["start"],
            F.array_position(all_kinds, finding["kind"]),
            span.alias("span"),
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["span"], ","
        )

    reported = F.filter(
        "findings",
        lambda finding: finding["kind"].isin(base_kinds)
        | finding["verdict"].isin("live", "shared"),
    )
    return scan_secrets(open_tables(spark, source)["documents"]).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(reported).alias("spans"),
        *(
            F.size(filter_findings("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def shard_assignment(
    spark: SparkSession, source: Source, shards: int = 24
) -> DataFrame:
    """Return each document's ``shard`` and ``slot`` after a uniform shuffle, with its record's byte size and checksum.

    Shards are balanced by row count, as recorded in ``law``. Adding a shard needs a reshuffle, so ``grown_shard`` is null.
    """
    text = null_to_empty("text")
    records = open_tables(spark, source)["documents"].select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return shuffle_into_shards(
        records, shards, key=("doc_id", "text_crc32")
    ).selectExpr(
        *records.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def token_digests(
    spark: SparkSession, source: Source, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its packed token ids and decoded text."""
    docs = open_tables(spark, source)["documents"]
    path = tokenizer_path or get_default_tokenizer_path()
    return encode_documents(docs, path, packed=True, with_decoded=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's canonical id, duplicate group size and content hash."""
    return find_exact_duplicates(
        open_tables(spark, source)["documents"], text_sha256=content_hash
    )


def class_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's log10 probability under a class model, with a unigram baseline as ``base_score``.

    A tenth of the ids are ``held_out`` from training. Rows with a null id are also excluded, and have a null ``held_out``.
    """
    docs = open_tables(spark, source)["documents"]
    held_out = assign_fold("doc_id", 10) == 0
    model = train_class_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Learn quality rules from the labels and return each document's counts, ``kept`` flag and rejecting rule."""
    tables = open_tables(spark, source)
    rules = learn_quality_rules(tables["documents"], tables["labels"])
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(tables["documents"], rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def near_duplicate_components(
    spark: SparkSession, source: Source, threshold: float = 0.85
) -> DataFrame:
    """Return the smallest id in each document's near-duplicate connected component, and whether that id is its own."""
    return find_near_duplicates(open_tables(spark, source)["documents"], threshold)
