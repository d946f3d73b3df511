"""Map rare word forms to a shared stem.

In languages with inflection or compounding, an insult has dozens of forms, each too rare to be
discriminative and many unseen in training. A *stem* is a prefix of three to eight bytes whose rare
words are, in aggregate, strongly associated with class 1. The language models count all of them as
one token. The probability of the specific form is a factor shared by both classes, so it cancels.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import Batches, split_text_batches
from orderloom.llm.class_counts import (
    CLASSES,
    log_likelihood_ratio,
    is_discriminative,
    sum_per_class,
)
from orderloom.llm.words import tokenize_lowercase
from orderloom.runtime import materialize, scratch_scope

# Minimum ratio of a stem's frequency in class 1 to its frequency in class 0.
MIN_CLASS_ASSOCIATION = 16

_STEM_MASKS = (*(256**size - 1 for size in range(3, 8)), -1)
_WORD_OCCURRENCES_SCHEMA = "example long, label int, word long, head long"


@dataclass(frozen=True)
class Stems:
    """Learned stems, encoded like ``Words.heads``, and the hashes of words exempt from stemming."""

    beginnings: np.ndarray
    spared: np.ndarray

    def pool(self, hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Return the word ``hashes`` with each non-exempt word replaced by its stem, if any."""
        shortest_mask = _STEM_MASKS[0]
        tokens = hashes.copy()
        candidates = np.flatnonzero(
            np.isin(prefixes & shortest_mask, self.beginnings & shortest_mask)
        )
        candidates = candidates[~np.isin(hashes[candidates], self.spared)]
        for mask in _STEM_MASKS:
            matches = candidates[np.isin(prefixes[candidates] & mask, self.beginnings)]
            tokens[matches] = prefixes[matches] & mask
        return tokens


@scratch_scope()
def learn_stems(examples: DataFrame) -> Stems:
    """Learn stems from a bounded sample of distinct examples with ``text`` and ``label`` columns.

    A word is rare unless it is discriminative on its own or occurs in multiple class 0 texts. A
    stem must occur in at least two class 1 texts, and no stem is a prefix of another.
    """
    occurrences = materialize(_extract_distinct_words(examples))
    words_per_example = occurrences.groupBy("example", "label").count()
    totals = words_per_example.agg(
        F.array(*sum_per_class("docs", F.lit(1))),
        F.array(*sum_per_class("uses", F.col("count"))),
    ).first()
    doc_totals, word_totals = (
        [total or 1 for total in class_totals] for class_totals in totals
    )

    positive_id = F.when(F.col("label") == 1, F.col("example"))
    word_stats = materialize(
        occurrences.groupBy("word", "head")
        .agg(
            *sum_per_class("docs", F.lit(1)),
            F.min(positive_id).alias("one"),
            F.max(positive_id).alias("other"),
        )
        .withColumn(
            "rare", (F.col("docs_0") < 2) & ~is_discriminative("docs", doc_totals)
        )
    )
    is_associated = (
        F.col("uses_1") / word_totals[1]
        >= MIN_CLASS_ASSOCIATION * F.col("uses_0") / word_totals[0]
    )
    candidates = (
        word_stats.filter("rare")
        .withColumn("stem", F.explode(_candidate_prefixes()))
        .groupBy("stem")
        .agg(
            *(F.sum(f"docs_{label}").alias(f"uses_{label}") for label in CLASSES),
            (F.min("one") != F.max("other")).alias("recurs"),
        )
        .filter(
            F.col("recurs") & is_associated & is_discriminative("uses", word_totals)
        )
        .select(log_likelihood_ratio("uses", word_totals), "stem")
    )
    stems = _drop_overlapping_stems(
        stem for _, stem in sorted(candidates.collect(), reverse=True)
    )
    has_stem = F.arrays_overlap(_candidate_prefixes(), F.lit(stems).cast("array<long>"))
    exempt_words = word_stats.filter(~F.col("rare") & has_stem).select("word").toArrow()
    return Stems(np.array(stems, np.int64), exempt_words["word"].to_numpy())


def _extract_distinct_words(examples: DataFrame) -> DataFrame:
    """Return one row per distinct word in each example."""

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = tokenize_lowercase(batch["text"])
            hashes = words.hashes().view(np.int64)
            row_indices = words.owners()
            _, unique_indices = np.unique(hashes ^ row_indices, return_index=True)
            occurrences = batch.select(["example", "label"]).take(
                row_indices[unique_indices]
            )
            occurrences = occurrences.append_column(
                "word", pa.array(hashes[unique_indices])
            )
            yield occurrences.append_column(
                "head", pa.array(words.heads()[unique_indices])
            )

    keyed_examples = examples.select(
        F.xxhash64("text").alias("example"), "label", "text"
    )
    return keyed_examples.mapInArrow(tokenize_batches, _WORD_OCCURRENCES_SCHEMA)


def _candidate_prefixes() -> Column:
    prefixes = F.array_distinct(
        F.array(*(F.col("head").bitwiseAND(mask) for mask in _STEM_MASKS))
    )
    return F.filter(prefixes, lambda stem: F.shiftrightunsigned(stem, 16) > 0)


def _drop_overlapping_stems(ranked_stems: Iterable[int]) -> list[int]:
    """Drop stems that are a prefix or an extension of a retained, higher-ranked stem.

    ``ranked_stems`` must be ordered by descending score.
    """
    selected, covered_prefixes = set(), set()
    for stem in ranked_stems:
        prefixes = {stem & mask for mask in _STEM_MASKS}
        if stem not in covered_prefixes and selected.isdisjoint(prefixes):
            selected.add(stem)
            covered_prefixes |= prefixes
    return sorted(selected)
