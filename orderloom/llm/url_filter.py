"""Allow or block URLs using an arbitrarily large list of host and path rules.

Each URL is expanded into lookup keys: a suffix of its host followed by a prefix of its path. These
are joined to the rules on the first four bytes of their SHA-256, and verified by the full digest.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.joins import broadcast_if_small, stored
from orderloom.runtime import materialize

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from after the first ``://`` up to ``/``, ``?`` or ``#``; '' if absent.

    Only ASCII letters are lower-cased.
    """
    return _lowercase_ascii(
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )


def url_path(url: Column | str) -> Column:
    """Extract the raw path, from after the host up to ``?`` or ``#``; '' if absent."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` of each ``url`` to ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest rule wins, then the longer host, then ``block``.
    A null rule path matches every path; rules without a host or verdict are ignored.

    An unmatched URL gets a null rule and the ``default`` verdict. So does one that is null or
    lacks ``://``, whose host and path are empty. All rows are preserved, including duplicates, and
    existing columns with any of the four output names are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    url = F.col("url").cast("string")
    parsed_pages = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("row"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    best_rules = _find_best_matching_rules(
        parsed_pages.select("host", "path"), rules, prefix_bytes
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    pages_with_rules = parsed_pages.join(best_rules, ["host", "path"], "left")
    return pages_with_rules.select("row.*", "host", "path", "rule", verdict)


@stored
def _find_best_matching_rules(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    rules = materialize(
        rules.select(
            _lowercase_ascii(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
            "verdict",
        )
        .filter((F.col("host") != "") & F.isnotnull("verdict"))
        .distinct()
    )
    # Lookup keys are only needed for the host depths and path lengths that occur in the rules.
    host_depths, path_lengths, invalid_verdict = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
        F.max(F.when(~F.col("verdict").isin(*VERDICTS), F.col("verdict"))),
    ).first()
    if invalid_verdict is not None:
        raise ValueError(
            f"A rule has the verdict {invalid_verdict!r}; it must be one of {VERDICTS}."
        )

    rule = F.concat("host", "path").alias("rule")
    hashed_rules = rules.select(
        _hash_host_and_path(F.col("host"), F.col("path")).alias("rule_digest"),
        F.struct(F.length(rule), F.length("host"), "verdict", rule).alias("precedence"),
    )
    same_prefix = F.substring("digest", 1, prefix_bytes) == F.substring(
        "rule_digest", 1, prefix_bytes
    )
    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    return (
        _build_lookup_digests(urls, host_depths, path_lengths)
        .join(broadcast_if_small(hashed_rules), same_prefix)
        .groupBy("host", "path")
        .agg(F.max(match_precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )


def _build_lookup_digests(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Compute a ``digest`` per (host suffix, path prefix) pair at the given depths and lengths."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        _filter_sizes_up_to(host_depths, F.size(labels)),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    prefixes = F.transform(
        _filter_sizes_up_to(path_lengths, F.length("path")), lambda n: F.left("path", n)
    )
    return (
        urls.withColumn("suffix", F.explode(suffixes))
        .withColumn("prefix", F.explode(prefixes))
        .select(
            "host",
            "path",
            _hash_host_and_path(F.col("suffix"), F.col("prefix")).alias("digest"),
        )
    )


def _filter_sizes_up_to(sizes: list[int], limit: Column) -> Column:
    return F.filter(F.lit(sizes).cast("array<int>"), lambda size: size <= limit)


def _hash_host_and_path(host: Column, path: Column) -> Column:
    # A host never contains a question mark, so it is an unambiguous separator.
    return F.unhex(F.sha2(F.concat_ws("?", host, path), 256))


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
