"""Small synthetic corpora for the tests."""

import random

from orderloom.runtime import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc row spans kept key anchor digest start size count label fingerprint first place part "
    "n_words n_hit item_ids layout node rule_digest"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "ÀÉ İ ß ΣΑΣ 漢字 \U0001f600 e\u0301",
    "no\u00a0break\u3000wide\u2028line\x85next \u00a0 \u3000  end",
    "nul\x00inside \x1c\x1f control \x7f",
    "  leading and trailing  \n",
    "it's they'll WE'RE 12345 3.14 <|endoftext|>  <|endoftext|> <unk> \u2581",
]


def random_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def create_partitioned_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with ``rows`` spread across several partitions."""
    return create_literal_df(spark, rows, schema).repartition(3)


def with_ids(texts):
    return list(enumerate(texts))


def with_conflicting_columns(df):
    """Add columns with conflicting or dotted names, each containing its own name as the value."""
    names = [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def preserves_conflicting_columns(df):
    names = [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    return df.select(*(f"`{name}`" for name in names)).distinct().collect() == [
        tuple(names)
    ]
