"""Quality filtering by rules that a person can read: two fixed ones, then a list learnt from labelled documents.

Statistics and rules are plain column expressions, so filtering is one scan without a shuffle or Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.decision_list import Rule, first_matching_rule, learn_rules
from claimloom.llm.labelled import sample_labelled_docs
from claimloom.llm.text import bind_once, null_to_empty, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# The characters that are counted, by the name of the count.
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_punctuation": r"\p{P}",
}

# What rules may test: each statistic is one count divided by another.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another item has too. Items must sort by their key, so that equal ones are neighbours."""

    def beside_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(F.get(ordered, at + 1)))
            | (key(item) == key(F.get(ordered, at - 1))),
        )

    return bind_once(F.sort_array(items), beside_equal)


def _count_repeated_ngram_words(text_words: Column) -> Column:
    """How many words lie in a window of ``REPEAT_WINDOW`` words that occurs twice or more.

    Each window becomes one long, its hash above its position, which is cheap to sort. Only windows that share
    a hash are then spelled out and compared, so the count is exact and takes n log n steps.
    """

    def window(start: Column) -> list[Column]:
        return [
            F.get(text_words, start + offset if offset else start)
            for offset in range(REPEAT_WINDOW)
        ]

    def spelled(code: Column) -> Column:
        start = code.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    starts = F.slice(
        text_words, 1, F.greatest(F.size(text_words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    codes = F.transform(
        starts,
        lambda _, start: F.shiftleft(F.xxhash64(*window(start)), 32).bitwiseOR(start),
    )
    suspects = _filter_duplicate_keys(codes, lambda code: F.shiftright(code, 32))
    repeats = _filter_duplicate_keys(
        F.transform(suspects, spelled), lambda suspect: suspect["words"]
    )
    covered = F.transform(
        repeats,
        lambda repeat: F.array(*(repeat["start"] + at for at in range(REPEAT_WINDOW))),
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _with_statistics(docs: DataFrame, *carried: Column | str) -> DataFrame:
    """The ``carried`` columns beside the counts and ratios of each text. A ratio over nothing is 0."""
    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def counts(parts: Column) -> Column:
        text_words = parts["words"]
        text_lines = parts["lines"]
        figures = {
            "n_words": F.size(text_words),
            "word_chars": F.length(F.array_join(text_words, "")),
            "n_repeat_words": _count_repeated_ngram_words(text_words),
            "n_lines": F.size(text_lines),
            "n_dup_lines": F.size(text_lines) - F.size(F.array_distinct(text_lines)),
        }
        return F.struct(
            *(figure.cast("long").alias(name) for name, figure in figures.items())
        )

    # As the output of a generator, the counts are computed once, however many rules and filters use them.
    split_once = F.inline(
        F.transform(
            F.array(F.struct(words(text).alias("words"), lines.alias("lines"))), counts
        )
    )
    characters = (
        F.regexp_count(text, F.lit(pattern)).cast("long").alias(name)
        for name, pattern in _CHARACTER_CLASSES.items()
    )
    ratios = {
        name: F.col(part) / F.greatest(whole, F.lit(1))
        for name, (part, whole) in RATIOS.items()
    }
    return docs.select(*carried, split_once, *characters).withColumns(ratios)


def _apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    judged = statistics.withColumns(
        {"base_failed": base_failed, "rejected_by": first_matching_rule(rules)}
    )
    return judged.withColumn("kept", F.expr("NOT base_failed AND rejected_by IS NULL"))


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 10_000,
    seed: int = 0,
) -> list[Rule]:
    """Ordered rules over ``RATIOS`` that pick out the documents labelled 0 among those that pass the base rules.

    The statistics of at most ``max_examples`` labelled documents are collected for the fit. Null labels are
    ignored. Without examples of both kinds there are no rules.
    """
    sample = _with_statistics(
        sample_labelled_docs(docs, labels, label, max_examples, seed), "doc_id", "label"
    )
    rows = sorted(
        _apply_quality_rules(sample, rules=())
        .filter("kept")
        .select("doc_id", "label", *RATIOS)
        .collect()
    )
    examples = {name: np.array([row[name] for row in rows], float) for name in RATIOS}
    return learn_rules(
        examples, np.array([not row["label"] for row in rows], bool), seed=seed
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For every row: ``doc_id``, its counts and ratios, ``base_failed``, ``rejected_by`` and ``kept``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words, as a null or empty one does, or if more
    than ``MAX_REPEAT_PERCENT`` of them lie in repeated windows. ``rejected_by`` words the first learnt rule that
    holds. Each row is judged alone, so null and repeated ids make no difference.
    """
    return _apply_quality_rules(_with_statistics(docs, "doc_id"), rules)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The whole rows that ``judge_quality`` keeps."""
    return (
        _apply_quality_rules(_with_statistics(docs, F.struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )
