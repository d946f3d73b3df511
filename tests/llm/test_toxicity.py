"""Tests that the per-class language models are valid distributions and classify held-out texts.

The "insults" are nonsense words made up for these tests.
"""

import random

import numpy as np
import pytest

from orderloom.llm.class_counts import is_discriminative
from orderloom.llm.kneser_ney import fit_class_models, compute_token_probabilities
from orderloom.llm.stems import learn_stems
from orderloom.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from tests.comparing import sort_rows, physical_plan, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    random_text,
    create_partitioned_df,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
EXAMPLE_SCHEMA = "text string, label int"


def make_post(seed, is_toxic):
    """Generate a post. Both classes use "go" and "away"; only toxic posts add an insult or "go away"."""
    rng = random.Random(seed)
    words = [
        f"w{int(rng.paretovariate(0.4)) % 3000}" for _ in range(rng.randint(20, 50))
    ]
    toxic_phrases = (
        [rng.choice(["Grumblewit!", "snarkface", "go away"])] * 2 if is_toxic else []
    )
    for phrase in ["go home", "far away", *toxic_phrases]:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


POSTS = [(doc_id, make_post(doc_id, doc_id % 5 == 0)) for doc_id in range(1200)]
TRAINING_LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(900)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (901, None),
        (902, 7),
        (5000, 1),
        (0, 1),
        (2000, 1),
        (2001, 0),
    ]
    docs_df = create_partitioned_df(
        spark, [*POSTS, *POSTS[:50], (None, "x"), (2000, None), (2001, "")]
    )
    labels_df = create_partitioned_df(
        spark, TRAINING_LABELS + edge_case_labels, LABEL_SCHEMA
    )
    return fit_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )


def test_classifies_held_out_posts(spark, model):
    scores = collect_sorted(
        model.score(create_partitioned_df(spark, POSTS[900:])), "doc_id", "score"
    )
    for is_toxic in (True, False):
        correct = [
            (score >= THRESHOLD) == is_toxic
            for doc_id, score in scores
            if (doc_id % 5 == 0) == is_toxic
        ]
        assert np.mean(correct) >= 0.95


def test_save_and_load_preserve_scores_and_reject_overwrite(spark, model, tmp_path):
    docs_df = create_partitioned_df(
        spark, [*POSTS[900:], *enumerate([*EDGE_CASE_TEXTS, "snarkling"])]
    )
    examples = [(f"snark{i} {random_text(i, 9, 20)}", 1) for i in range(40)]
    examples += [(f"{i}th {random_text(i, 9, 20)}", 0) for i in range(40, 80)]
    stemmed_model = ToxicityModel(
        fit_class_models(create_partitioned_df(spark, examples, EXAMPLE_SCHEMA))
    )
    assert len(stemmed_model.classes.stems.beginnings)
    for name, original in {
        "fitted": model,
        "stemmed": stemmed_model,
        "blank": ToxicityModel(None),
    }.items():
        original.save(spark, model_path := str(tmp_path / name))
        assert collect_sorted(
            ToxicityModel.load(spark, model_path).score(docs_df)
        ) == collect_sorted(original.score(docs_df))
        with pytest.raises(FileExistsError):
            model.save(spark, model_path)
    with pytest.raises(FileNotFoundError):
        ToxicityModel.load(spark, str(tmp_path))


def test_conditional_probabilities_sum_to_one(model):
    unigrams, bigrams = model.classes.tables.value
    vocabulary = unigrams.index.to_numpy()
    divergent_contexts = (
        (unigrams["backoff_0"] - unigrams["backoff_1"]).abs().nlargest(5).index
    )
    for context in [
        *divergent_contexts,
        *unigrams["alone_1"].nlargest(5).index,
        0,
        vocabulary[-1],
    ]:
        pairs = np.column_stack([np.full(len(vocabulary), context), vocabulary]).ravel()
        for probabilities in compute_token_probabilities(pairs, unigrams, bigrams):
            assert probabilities.min() > 0 and probabilities[
                ::2
            ].sum() == pytest.approx(1)


def test_pooled_count_probabilities_match_hand_computed_values(spark):
    examples_df = create_partitioned_df(
        spark, [("a b", 0), ("a b", 1), ("c b", 0)], EXAMPLE_SCHEMA
    )
    unigrams, bigrams = fit_class_models(examples_df).tables.value
    # Per-class continuation counts for an unseen word, "c", "a", the end token and "b".
    counts = [(0, 0), (1, 0), (1, 1), (1, 1), (2, 1)]
    unigram_probs = [
        (max(sum(class_counts) - 0.75, 0) + 3 * (min(class_counts) + 1) / 8) / 8
        for class_counts in counts
    ]
    discounted_bigram_probs = [0, 1.25 / 3, 1.25 / 2, 2.25 / 3]
    for label in (0, 1):
        assert sorted(unigrams[f"alone_{label}"]) == pytest.approx(unigram_probs)
        assert sorted(bigrams[f"direct_{label}"]) == pytest.approx(
            discounted_bigram_probs
        )
        assert sorted(unigrams[f"backoff_{label}"]) == pytest.approx(
            [0.25, 0.375, 1.75 / 3, 1, 1]
        )


def test_edge_case_rows_are_scored_on_full_text_without_shuffle(spark, model):
    clean_text, toxic_text = (
        " ".join(make_post(n, is_toxic) for n in range(2000, 4000))
        for is_toxic in (False, True)
    )
    clean_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (0, clean_text),
        (0, clean_text),
    ]
    rows = [
        *clean_rows,
        (1, clean_text[:20_000] + " " + toxic_text),
        (None, "GRUMBLEWIT"),
    ]
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows))
    scores = dict(
        collect_sorted(
            model.score(docs_df.selectExpr("*", "'old' AS score")), "text", "score"
        )
    )
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[None] == scores[""] == 0
    )

    filtered_df = model.drop_toxic(docs_df)
    assert collect_sorted(filtered_df, "doc_id", "text") == sort_rows(clean_rows)
    assert filtered_df.columns == docs_df.columns and preserves_conflicting_columns(
        filtered_df
    )
    assert "hashpartitioning" not in physical_plan(filtered_df)


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    benign_text = random_text(1, 60, vocabulary=10**6)
    near_duplicates = [
        (3000 + n, f"{benign_text} grumblewit number{n}") for n in range(100)
    ]
    labels_df = create_partitioned_df(
        spark,
        TRAINING_LABELS + [(doc_id, 1) for doc_id, _ in near_duplicates],
        LABEL_SCHEMA,
    )
    fitted_model = fit_toxicity(
        create_partitioned_df(spark, POSTS + near_duplicates), labels_df
    )
    assert (
        fitted_model.drop_toxic(
            create_partitioned_df(spark, [(1, benign_text), (2, make_post(5000, True))])
        ).count()
        == 1
    )


def make_inflected_post(doc_id):
    """Generate a post, with unique inflections of the insult if toxic. "Snörkel" is benign."""
    forms = (
        f"snörk{doc_id}a Snörk{doc_id}b"
        if doc_id % 5 == 0
        else "snörkel" * (doc_id % 2)
    )
    return f"{make_post(doc_id, False)} {forms}"


def test_flags_unseen_inflections_but_not_benign_word_with_same_stem(spark):
    docs_df = create_partitioned_df(
        spark, [(doc_id, make_inflected_post(doc_id)) for doc_id in range(400)]
    )
    fitted_model = fit_toxicity(
        docs_df, create_partitioned_df(spark, TRAINING_LABELS[:200], LABEL_SCHEMA)
    )
    retained_ids = collect_sorted(
        fitted_model.drop_toxic(docs_df.filter("doc_id >= 200")), "doc_id"
    )
    assert retained_ids == sort_rows(
        (doc_id,) for doc_id in range(200, 400) if doc_id % 5
    )


def test_stem_requires_two_documents_and_suppresses_overlapping_prefixes(spark):
    rows = [
        (make_inflected_post(doc_id), int(doc_id % 5 == 0)) for doc_id in range(200)
    ]
    rows.append((" ".join(f"serial{number}" for number in range(100)), 1))
    (stem,) = learn_stems(
        create_partitioned_df(spark, rows, EXAMPLE_SCHEMA)
    ).beginnings.tolist()
    assert stem == int.from_bytes("snörk".encode(), "little")


def test_is_discriminative_requires_significance_and_large_effect(spark):
    rows = [
        ("common", 7000, 900),
        ("rare", 0, 3),
        ("insult", 1, 9),
        ("courtesy", 900, 2),
    ]
    counts_df = create_partitioned_df(
        spark, rows, "word string, docs_0 long, docs_1 long"
    )
    discriminative_df = counts_df.filter(is_discriminative("docs", [10_000, 1000]))
    assert collect_sorted(discriminative_df, "word") == [("courtesy",), ("insult",)]


def test_max_class_bytes_limits_model_size(spark):
    docs_df = create_partitioned_df(spark, POSTS)
    labels_df = create_partitioned_df(spark, TRAINING_LABELS, LABEL_SCHEMA)
    unigrams, bigrams = fit_toxicity(
        docs_df, labels_df, max_class_bytes=600
    ).classes.tables.value
    assert len(unigrams) + len(bigrams) < 600


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), (POSTS[:9], []), (POSTS[:9], [(0, 1)])]
)
def test_keeps_all_rows_when_training_class_is_missing(spark, rows, labels):
    docs_df = create_partitioned_df(spark, rows)
    assert fit_toxicity(
        docs_df, create_partitioned_df(spark, labels, LABEL_SCHEMA)
    ).drop_toxic(docs_df).count() == len(rows)
