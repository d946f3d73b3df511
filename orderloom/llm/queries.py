"""Queries that run each corpus operator with production settings on a directory of input tables.

The directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Each query returns one compact row per record for validation, with texts and ids
reported as digests. Vocabularies are read from the directory set in ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    byte_bpe,
    decontamination,
    sharding,
    simhash,
    style_tree,
    substrings,
    token_files,
    top_k,
    toxicity,
    url_filter,
)
from orderloom.llm.joins import text
from orderloom.runtime import create_literal_df, create_scratch_dir
from orderloom.sources import files

NUM_SHARDS = 24
EOS_TOKEN_ID = 2
QUERY_SAMPLE_INTERVAL = 100
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(files.join(sf_dir, f"{name}.parquet"))


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", text())


def _tokenizer_file_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels in ``sf_dir``, excluding the 25% holdout set."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(_read_texts(spark, sf_dir), train_labels)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each document as byte-level BPE ``ids``, with digests of the ids and decoded text."""
    ranks = byte_bpe.read_ranks(_tokenizer_file_path("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(
        docs, byte_bpe.build_sentencepiece_model(ranks), round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 35 words.

    Return each document's total and removed word counts, and a digest of the remaining text.
    """
    deduplicated = substrings.remove_duplicate_substrings(_read_texts(spark, sf_dir))
    normalized_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    remaining_text = F.col("kept")
    num_spaces = F.octet_length(remaining_text) - F.octet_length(
        F.replace(remaining_text, F.lit(" "))
    )
    return deduplicated.withColumn(
        "kept", F.coalesce(F.trim(normalized_text), F.lit(""))
    ).select(
        "doc_id",
        (F.col("n_removed") + num_spaces + (remaining_text != "").cast("int")).alias(
            "n_words"
        ),
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    articles = style_tree.extract_main_text(read_table(spark, sf_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored = train_toxicity_model(spark, sf_dir).score(_read_texts(spark, sf_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by quantized inner product for every 100th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vector = top_k.quantize(F.col("embedding").cast("array<double>"))
    vectors = embeddings.select("vec_id", vector.alias("vector"))
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_texts(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to 24 shards of similar byte size and list the records written."""
    output_dir = files.join(create_scratch_dir(spark), "shards")
    return sharding.write_shards(
        read_table(spark, sf_dir, "documents"), output_dir, NUM_SHARDS
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce(text(), F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def compressed_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as compressed token files, then read back and summarise each document."""
    output_dir = create_scratch_dir(spark)
    tokenizer_path = _tokenizer_file_path("byte_bpe_50k.json")
    token_files.write_token_files(
        _read_texts(spark, sf_dir), output_dir, tokenizer_path, EOS_TOKEN_ID
    )
    tokenized_docs = token_files.read_documents(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of both results."""
    return encode_with_digests(_read_texts(spark, sf_dir)).drop("ids")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block decision and matching rule for each page's URL."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    urls = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(urls, rules).drop("url")


def contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap counts and a digest of the matching item ids."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.measure_contamination(
        _read_texts(spark, sf_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


# Equivalent brute-force reference queries for DuckDB, over views named after the input tables.

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word,
           CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT doc_id, place, word,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAREST_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""

_UPPER_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}), places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_UPPER_TO_LOWER})
               AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM places p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_TOKENIZE_SQL = rf"""regexp_extract_all(
        translate(coalesce(text, ''), {_UPPER_TO_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_TOKENIZE_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_TOKENIZE_SQL} AS words, least(len(words), 13) AS span
    FROM benchmark WHERE span > 0
), item_windows AS (
    SELECT item_id, unnest([words[i:i + span - 1] FOR i IN range(1, len(words) - span + 2)]) AS run
    FROM items
), doc_windows AS (
    SELECT doc_id, span, unnest(range(1, len(words) - span + 2)) AS place,
           unnest([words[i:i + span - 1] FOR i IN range(1, len(words) - span + 2)]) AS run
    FROM docs, (SELECT DISTINCT span FROM items)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + span)) AS place
    FROM doc_windows JOIN item_windows USING (run)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""
