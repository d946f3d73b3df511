"""Interpolated Kneser-Ney bigram models for two classes, with backoff to shared counts.

For each class::

    P(word | previous) = (kept(previous, word) + freed(previous) * P(word)) / total(previous)
    P(word)            = (kept(word) + freed * P_shared(word)) / total

``kept`` is the discounted count, and ``freed`` is the backoff mass (the sum of the discounts). A
word's count is its continuation count, the number of distinct words that precede it. ``P_shared``
is based on the minimum of that count across the two classes, with add-one smoothing.

An n-gram uses class-specific counts only if its document frequency differs significantly between
the classes. All other n-grams, including every rare one, use counts pooled across both classes and
contribute almost nothing to the difference between the models. A bigram seen in only one document
gives its entire count to the backoff mass. Rare words with a discriminative stem are counted as
that stem; see ``orderloom.llm.stems``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    Batches,
    mix64,
    lengths_to_offsets,
    find_runs,
    split_text_batches,
    slice_texts_by_bytes,
)
from orderloom.llm.class_counts import CLASSES, is_discriminative, sum_per_class
from orderloom.llm.stems import Stems, learn_stems
from orderloom.llm.words import tokenize_lowercase
from orderloom.runtime import materialize, scratch_scope
from orderloom.sources import files

DISCOUNT = 0.75

_BOUNDARY_TOKEN = 0
_SAVED_TABLES = ("words", "bigrams", "stems", "spared")
_BIGRAM_COUNTS_SCHEMA = (
    "label int, bigram long, previous long, word long, times long, first_use boolean"
)


@dataclass(frozen=True)
class ClassModels:
    """Both class models, as word and bigram lookup tables whose last rows cover unseen n-grams."""

    tables: Broadcast
    stems: Stems

    def log_ratio(self, text: Column | str) -> Column:
        """Return a text's mean per-token log-likelihood ratio of class 1 to class 0.

        The result is null for a text without words.
        """
        tables, stems = self.tables, self.stems

        def compute_log_ratios(texts: pa.Array) -> pa.Array:
            token_batches = (
                _tokens(texts[chunk], stems) for chunk in slice_texts_by_bytes(texts)
            )
            ratios = [
                _mean_log_ratios(*batch, *tables.value) for batch in token_batches
            ]
            return pa.array(np.concatenate(ratios), from_pandas=True)

        return F.arrow_udf(compute_log_ratios, "double")(text)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the models as new Parquet tables in ``model_dir``; ``place`` is the row index."""
        stem_tables = (
            pd.DataFrame(index=keys)
            for keys in (self.stems.beginnings, self.stems.spared)
        )
        for name, table in zip(
            _SAVED_TABLES, (*self.tables.value, *stem_tables), strict=True
        ):
            arrow_table = pa.table(
                {"key": table.index, "place": np.arange(len(table)), **table}
            )
            spark.createDataFrame(arrow_table).write.parquet(
                files.join(model_dir, name)
            )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClassModels":
        """Load and broadcast saved models, which are no larger than when they were fitted."""
        saved_tables = (
            spark.read.parquet(files.join(model_dir, name)) for name in _SAVED_TABLES
        )
        sorted_tables = (
            _collect_to_pandas(df).sort_values("place").drop(columns="place")
            for df in saved_tables
        )
        words, bigrams, *stem_tables = sorted_tables
        stems = Stems(*(table.index.to_numpy() for table in stem_tables))
        return cls(spark.sparkContext.broadcast((words, bigrams)), stems)


def _mean_log_ratios(
    tokens: np.ndarray, lengths: np.ndarray, words: pd.DataFrame, bigrams: pd.DataFrame
) -> np.ndarray:
    negative_probs, positive_probs = compute_token_probabilities(tokens, words, bigrams)
    sums = np.add.reduceat(
        np.log(positive_probs / negative_probs), lengths_to_offsets(lengths)[:-1]
    )
    return np.where(lengths > 1, sums / lengths, np.nan)


def compute_token_probabilities(
    tokens: np.ndarray, words: pd.DataFrame, bigrams: pd.DataFrame
) -> list:
    """Return P(token | previous token) per class for every token except the first."""
    token_indices = words.index.get_indexer(tokens)
    previous_indices = token_indices[:-1]
    word_indices = token_indices[1:]
    bigram_indices = bigrams.index.get_indexer(_hash_bigrams(tokens))
    return [
        bigrams[f"direct_{label}"].to_numpy()[bigram_indices]
        + words[f"backoff_{label}"].to_numpy()[previous_indices]
        * words[f"alone_{label}"].to_numpy()[word_indices]
        for label in CLASSES
    ]


def _tokens(texts: pa.Array, stems: Stems) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes or stems with boundary tokens around each text, and per-text lengths."""
    words = tokenize_lowercase(texts)
    tokens = stems.pool(words.hashes().view(np.int64), words.heads())
    boundaries = np.append(words.firsts, len(words.starts))
    return np.insert(tokens, boundaries, _BOUNDARY_TOKEN), words.counts + 1


def _hash_bigrams(tokens: np.ndarray) -> np.ndarray:
    return mix64(tokens[:-1].view(np.uint64)).view(np.int64) ^ tokens[1:]


def _count_bigrams(examples: DataFrame, stems: Stems) -> DataFrame:
    """Count bigram occurrences, returning one row per distinct bigram per example.

    ``first_use`` marks one row for each distinct word of an example.
    """

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens, lengths = _tokens(batch["text"], stems)
            bigrams = _hash_bigrams(tokens)
            doc_indices = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort((tokens[:-1], tokens[1:], doc_indices))
            run_starts, counts = find_runs((bigrams ^ doc_indices)[order])
            positions = order[run_starts]
            first_use = np.zeros(len(positions), bool)
            first_use[find_runs((tokens[1:] ^ doc_indices)[positions])[0]] = True
            yield pa.record_batch(
                {
                    "label": batch["label"].take(doc_indices[positions]),
                    "bigram": bigrams[positions],
                    "previous": tokens[positions],
                    "word": tokens[positions + 1],
                    "times": counts,
                    "first_use": first_use,
                }
            )

    return examples.select("text", "label").mapInArrow(
        count_partition, _BIGRAM_COUNTS_SCHEMA
    )


@scratch_scope()
def fit_class_models(examples: DataFrame) -> ClassModels:
    """Fit both models on the ``text`` and ``label`` of a bounded sample and broadcast them.

    The lookup tables have at most one row per token in the sample.
    """
    stems = learn_stems(examples)
    bigrams = materialize(
        _count_bigrams(examples, stems)
        .repartition("bigram")
        .groupBy("bigram", "previous", "word")
        .agg(
            *sum_per_class("count", F.col("times")),
            *sum_per_class("docs", F.lit(1)),
            *sum_per_class("word_docs", F.col("first_use").cast("int")),
        )
    )
    is_doc_start = (F.col("previous") == _BOUNDARY_TOKEN).cast("int")
    totals = bigrams.agg(
        F.array(
            *(F.sum(is_doc_start * F.col(f"docs_{label}")) for label in CLASSES)
        ).alias("docs"),
        F.array(*(F.sum(f"count_{label}") for label in CLASSES)).alias("tokens"),
        F.array(*(F.count_if(F.col(f"count_{label}") > 0) for label in CLASSES)).alias(
            "kinds"
        ),
    ).first()
    doc_counts, token_counts, distinct_bigram_counts = (
        [total or 1 for total in pair] for pair in totals
    )

    is_stem = F.col("word").isin(stems.beginnings.tolist())
    words = materialize(
        bigrams.groupBy("word")
        .agg(
            *(
                F.count_if(F.col(f"count_{label}") > 0).alias(f"count_{label}")
                for label in CLASSES
            ),
            *(F.sum(f"word_docs_{label}").alias(f"docs_{label}") for label in CLASSES),
        )
        .withColumn("telling", is_stem | is_discriminative("docs", doc_counts))
    )
    discriminative_words = F.broadcast(words.where("telling").select("word", "telling"))
    in_multiple_docs = F.col("docs_0") + F.col("docs_1") > 1
    discounted = (
        bigrams.join(discriminative_words, "word", "left")
        .withColumn(
            "telling", F.coalesce("telling", is_discriminative("docs", doc_counts))
        )
        .select("bigram", "previous", *_discount_counts(token_counts, in_multiple_docs))
    )
    contexts = discounted.groupBy("previous").agg(
        *(F.sum(name).alias(name) for name in discounted.columns[2:])
    )
    shared_count = F.least("count_0", "count_1").alias("shared")
    tables = _build_probability_tables(
        _collect_to_pandas(
            words.select(
                "word",
                shared_count,
                *_discount_counts(distinct_bigram_counts, F.lit(True)),
            )
        ),
        _collect_to_pandas(contexts),
        _collect_to_pandas(discounted.where(F.col("kept_0") + F.col("kept_1") > 0)),
    )
    return ClassModels(examples.sparkSession.sparkContext.broadcast(tables), stems)


def _discount_counts(
    class_totals: list[int], keep_condition: Column
) -> Iterator[Column]:
    """Yield ``kept`` and ``freed`` per class, scaling class-specific counts to the pooled total."""
    for label in CLASSES:
        discriminative = F.col("telling")
        count = F.when(discriminative, F.col(f"count_{label}")).otherwise(
            F.expr("count_0 + count_1")
        )
        weight = F.when(
            discriminative, sum(class_totals) / class_totals[label]
        ).otherwise(1.0)
        discounted_count = F.when(
            keep_condition & (count > 0), count - DISCOUNT
        ).otherwise(0.0)
        yield (weight * discounted_count).alias(f"kept_{label}")
        yield (weight * (count - discounted_count)).alias(f"freed_{label}")


def _collect_to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas(use_threads=False).set_index(df.columns[0])


def _append_unseen_row(table: pd.DataFrame) -> pd.DataFrame:
    """Append a row of zeros under an unused key. A lookup miss returns -1, selecting this row."""
    unused_key = table.index.to_numpy().max(initial=0) + 1
    return pd.concat([table, table.iloc[:0].reindex([unused_key], fill_value=0)])


def _build_probability_tables(
    words: pd.DataFrame, contexts: pd.DataFrame, bigrams: pd.DataFrame
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Normalise the discounted counts into word and bigram probability tables."""
    words = _append_unseen_row(words)
    bigrams = _append_unseen_row(bigrams)
    shared_probs = (words["shared"] + 1) / (words["shared"] + 1).sum()
    word_probs = pd.DataFrame(index=words.index)
    bigram_probs = pd.DataFrame(index=bigrams.index)
    for label in CLASSES:
        discounted_col = f"kept_{label}"
        backoff_col = f"freed_{label}"
        backoff_mass = words[backoff_col].sum() or 1
        word_probs[f"alone_{label}"] = (
            words[discounted_col] + backoff_mass * shared_probs
        ) / (words[discounted_col].sum() + backoff_mass)
        totals = contexts[discounted_col] + contexts[backoff_col]
        word_probs[f"backoff_{label}"] = (
            (contexts[backoff_col] / totals).reindex(words.index).fillna(1.0)
        )
        discounted_probs = (
            bigrams[discounted_col] / totals.reindex(bigrams["previous"]).to_numpy()
        )
        bigram_probs[f"direct_{label}"] = discounted_probs.fillna(0.0)
    return word_probs, bigram_probs
