"""Tests that sharding writes each row once, assigns contiguous slots and balances shard sizes."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from orderloom.llm.sharding import write_shards
from tests.comparing import sort_rows, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    with_ids,
    random_text,
    create_partitioned_df,
    with_conflicting_columns,
)


def texts_by_shard(result, expected_rows, num_shards):
    actual = collect_sorted(result, "shard", "slot", "doc_id", "text")
    assert sort_rows(row[2:] for row in actual) == sort_rows(expected_rows)
    texts = defaultdict(list)
    for shard, slot, _, text in actual:
        assert 0 <= shard < num_shards and slot == len(texts[shard])
        texts[shard].append(text)
    return texts


def test_shard_sizes_are_balanced_with_skewed_input(spark, tmp_path):
    rng = random.Random(1)
    hot_text = random_text(0, 30)
    texts = [
        random_text(seed, int(rng.paretovariate(1.5) * 10) % 200)
        for seed in range(1, 2000)
    ]
    rows = with_ids(texts * 2 + [hot_text] * 2000)
    docs_df = create_partitioned_df(spark, rows)
    output_dir = tmp_path / "shards"
    result = write_shards(docs_df, str(output_dir), 6, file_bytes=60_000)

    shards = texts_by_shard(result, rows, 6).values()
    sizes = [sum(len(text) + 8 for text in shard) for shard in shards]
    assert sizes == pytest.approx([sum(sizes) / 6] * 6, rel=0.02)
    assert sum(hot_text in shard for shard in shards) > 1
    assert sum(len(set(shard) - {hot_text}) for shard in shards) == len(set(texts))
    assert len(list(output_dir.glob("shard=0/*.parquet"))) > 1

    repartitioned_result = write_shards(
        docs_df.repartition(5), str(tmp_path / "again"), 6, file_bytes=60_000
    )
    assert collect_sorted(repartitioned_result) == collect_sorted(result)


def test_handles_edge_cases_and_more_shards_than_rows(spark, tmp_path):
    rows = with_ids([*EDGE_CASE_TEXTS, "x" * 500_000]) + [
        (None, None),
        (None, "a"),
        (-1, "a"),
        (-1, "a"),
    ]
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows)).selectExpr(
        "*", "'a' shard", "'b' slot"
    )
    result = write_shards(docs_df, str(tmp_path / "shards"), 24)
    texts_by_shard(result, rows, 24)
    assert preserves_conflicting_columns(result)


def test_accepts_empty_input_and_rejects_existing_path(spark, tmp_path):
    assert write_shards(
        create_partitioned_df(spark, []), str(tmp_path / "shards"), 3
    ).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(create_partitioned_df(spark, []), str(tmp_path), 3)
