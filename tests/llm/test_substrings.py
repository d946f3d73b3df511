"""Tests that seed-and-extend substring deduplication matches a brute-force window comparison."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.joins import select_keyed_texts
from orderloom.llm.substrings import remove_duplicate_substrings, repeated_spans
from orderloom.llm.winnowing import winnow
from orderloom.llm.words import WHITESPACE_TOKENIZER, ALPHANUMERIC_TOKENIZER, Words
from tests.comparing import sort_rows, collect_sorted
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    with_ids,
    random_text,
    create_partitioned_df,
    with_conflicting_columns,
)


def assert_matches_brute_force(result, rows, min_words=35):
    expected = brute_force.remove_duplicate_spans([text for _, text in rows], min_words)
    actual = result.select("doc_id", "text", "n_removed").collect()
    assert sort_rows(
        (doc_id, brute_force.blank_words(text), n) for doc_id, text, n in actual
    ) == sort_rows(
        (doc_id, *outcome) for (doc_id, _), outcome in zip(rows, expected, strict=True)
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb\0é, \n", max_size=40), min_size=1, max_size=6))
def test_tokenizers_match_reference_and_hash_words_uniquely(texts):
    for tokenizer, reference_split in (
        (WHITESPACE_TOKENIZER, brute_force.blank_words),
        (ALPHANUMERIC_TOKENIZER, brute_force.plain_words),
    ):
        words = Words(pa.array(texts, pa.string()), tokenizer)
        expected = list(map(reference_split, texts))
        assert words.counts.tolist() == list(map(len, expected))
        pairs = set(zip(words.hashes().tolist(), sum(expected, []), strict=True))
        assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


def test_winnowing_selects_sparse_anchors_and_covers_each_window_once(spark):
    texts_df = select_keyed_texts(
        create_partitioned_df(spark, [(1, random_text(1, 5000))])
    )
    segments = collect_sorted(
        winnow(texts_df, WHITESPACE_TOKENIZER, [35], 12), "start", "size"
    )
    assert len(segments) < 5000 / 10
    window_starts = [
        pos for start, size in segments for pos in range(start, start + size - 34)
    ]
    assert window_starts == list(range(5000 - 34))


@pytest.mark.parametrize(
    ("size", "seed_words", "vocabulary"), [(9, 2, 3), (14, 5, 2), (1, 12, 900)]
)
def test_finds_all_duplicates_with_frequent_anchors(
    spark, size, seed_words, vocabulary
):
    rows = with_ids(random_text(seed, seed % 90, vocabulary) for seed in range(90))
    assert_matches_brute_force(
        remove_duplicate_substrings(
            create_partitioned_df(spark, rows), size, seed_words
        ),
        rows,
        size,
    )


def test_repeated_spans_are_maximal_and_meet_min_length(spark):
    long_span = random_text(1, 90)
    min_span = random_text(2, 35)
    short_span = random_text(3, 34)
    texts = [
        f"a {long_span} b {min_span} c {short_span}",
        f"{short_span} d {long_span} e",
        f"{min_span}",
    ]
    actual = collect_sorted(
        repeated_spans(create_partitioned_df(spark, with_ids(texts))),
        "doc.doc_id",
        "spans",
    )
    assert actual == [(0, [(1, 91), (92, 127)]), (1, [(35, 125)]), (2, [(0, 35)])]


def test_handles_edge_cases_and_frequent_passage(spark):
    passage = random_text(0, 60).split()
    rng = random.Random(4)
    excerpts = (
        " ".join(passage[rng.randrange(20) : rng.randrange(40, 61)]) for _ in range(60)
    )
    texts = [
        f"{random_text(n, 9, 2)} {excerpt} {random_text(-n, 9, 2)}"
        for n, excerpt in enumerate(excerpts, 1)
    ]
    texts += [random_text(seed, 80) for seed in range(100, 200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 35,
        "lo " * 36,
        "x" * 700_000,
        random_text(5, 120_000),
    ]
    rows = with_ids(texts) + [
        (None, random_text(6, 50)),
        (None, random_text(100, 40)),
        (100, random_text(7, 50)),
    ]
    rows += [(999, random_text(8, 40))] * 2 + [
        (1000, f"  kept\tas\n is {random_text(8, 40)}\n\nend ")
    ]

    result = remove_duplicate_substrings(
        with_conflicting_columns(create_partitioned_df(spark, rows))
    )
    assert_matches_brute_force(result, rows)
    assert preserves_conflicting_columns(result)
    assert {(1000, "  kept\tas\n is end "), *with_ids(texts)[160:170]} <= set(
        collect_sorted(result, "doc_id", "text")
    )


def test_empty_input(spark):
    result = remove_duplicate_substrings(create_partitioned_df(spark, []))
    assert result.columns == ["doc_id", "text", "n_removed"] and result.isEmpty()
