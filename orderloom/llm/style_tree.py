"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, stored as a table with one row per node, so no task
has to hold an entire site. Content that varies across pages is important, and content that repeats
is boilerplate:

- A content node's importance is 1 minus the entropy of its phrases' distribution across its pages.
- A presentation node's importance is the entropy of its styles (its sequences of children).
- A branch's composite importance is a weighted combination of its node's and its children's.

Entropies use the node's page count as the logarithm base. Semantic markup, such as ``<article>``,
``<nav>`` or ``class="ad"``, sets the importance of its own text to 1 or 0. This covers cases the
tree cannot detect: single-page hosts, and ads or comments that never repeat.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderloom.llm.arrays import Batches, split_text_batches
from orderloom.llm.chunks import to_python_strings
from orderloom.llm.html_outline import FURNITURE, MAIN, Node, Outline
from orderloom.llm.joins import broadcast_if_small, limit_arrow_batch_size, stored
from orderloom.llm.url_filter import url_host
from orderloom.runtime import materialize

MIN_IMPORTANCE = 0.5
ATTENUATION = 0.9
MIN_OWN_CHARACTERS = 20

# Round importances so that floating-point summation order cannot push one across the threshold.
_ROUNDING_DIGITS = 9
_NODE_OCCURRENCES_SCHEMA = (
    "layout long, node long, path array<long>, share double, style long, prior double, "
    "phrases array<struct<phrase: long, length: long>>"
)
_BLOCKS_SCHEMA = "page_id long, url string, layout long, blocks array<struct<node: long, text: string>>"


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    A branch is removed if its composite importance is below ``min_importance``, unless it contains
    enough page-specific text. If nothing varies, as on a host of identical pages, only explicitly
    marked boilerplate is removed. The remaining blocks are joined with newlines, with character
    references decoded and whitespace collapsed.

    Null or empty HTML produces an empty text. A page without a host is treated as its own site.
    Duplicate rows and null ids each produce an output row, and other input columns are ignored.
    """
    url = F.col("url").cast("string")
    html = F.col("html").cast("string")
    site = F.xxhash64(F.coalesce(F.nullif(url_host(url), F.lit("")), html)).alias(
        "site"
    )
    sources = pages.select(F.col("page_id").cast("long"), url, site, html.alias("text"))
    noise_by_layout = broadcast_if_small(
        _find_noise_nodes_by_layout(sources, min_importance)
    )

    def build_page_rows(page: dict, outline: Outline) -> list[tuple]:
        blocks = [(node.path[-1], text) for node, text in outline.blocks]
        return [(page["page_id"], page["url"], _hash_layout(outline), blocks)]

    noise_nodes = F.coalesce("noisy", F.array())
    main_blocks = F.filter(
        "blocks", lambda block: ~F.array_contains(noise_nodes, block.node)
    )
    parsed_pages = _parse_pages(sources, build_page_rows, _BLOCKS_SCHEMA).join(
        noise_by_layout, "layout", "left"
    )
    return parsed_pages.select(
        "page_id", "url", F.array_join(main_blocks["text"], "\n").alias("text")
    )


def _parse_pages(
    sources: DataFrame, build_rows: Callable[[dict, Outline], list], schema: str
) -> DataFrame:
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def parse_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            pages = zip(
                batch.drop_columns("text").to_pylist(), to_python_strings(batch["text"])
            )
            page_rows = (
                build_rows(page, Outline(html, page["site"])) for page, html in pages
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(chain.from_iterable(page_rows), row_type)
            )

    return limit_arrow_batch_size(sources).mapInArrow(parse_batches, schema)


def _hash_text(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode(errors="replace")) - 2**63


def _hash_layout(outline: Outline) -> int:
    """Hash a page's set of content nodes. Pages with the same hash have the same nodes removed."""
    return _hash_text(str(sorted({node.path[-1] for node, _ in outline.blocks})))


def _build_node_rows(_: dict, outline: Outline) -> list[tuple]:
    """Build one row per node of a page. ``share`` is the reciprocal of the parent's child count."""
    layout = _hash_layout(outline)
    rows = []
    stack = [(outline.root, 1.0)]
    while stack:
        node, share = stack.pop()
        stack += [(child, 1 / len(node.children)) for child in node.children]
        style = (
            None
            if node.texts
            else _hash_text(str([child.path[-1] for child in node.children]))
        )
        phrases = [(_hash_text(text), len(text)) for text in set(node.texts)]
        rows.append(
            (
                layout,
                node.path[-1],
                node.path,
                share,
                style,
                _importance_prior(node),
                phrases,
            )
        )
    return rows


def _importance_prior(node: Node) -> float | None:
    return {MAIN: 1.0, FURNITURE: 0.0}.get(node.role) if node.texts else None


@stored
def _find_noise_nodes_by_layout(sources: DataFrame, min_importance: float) -> DataFrame:
    """List the content nodes to remove per ``layout``. Each list is bounded by one page's nodes."""
    occurrences = materialize(
        _parse_pages(
            sources.select("site", "text"), _build_node_rows, _NODE_OCCURRENCES_SCHEMA
        )
    )
    noise_nodes = materialize(
        _find_noise_nodes(materialize(_build_style_tree(occurrences)), min_importance)
    )
    content_nodes = (
        occurrences.where(F.isnull("style")).select("layout", "node").distinct()
    )
    return (
        content_nodes.join(noise_nodes, "node")
        .groupBy("layout")
        .agg(F.collect_list("node").alias("noisy"))
    )


def _build_style_tree(occurrences: DataFrame) -> DataFrame:
    """Compute each node's ``pages``, ``styles`` and ``characters`` counts and own ``importance``."""
    page_count = F.col("pages")
    length = F.col("length")
    node_stats = (
        occurrences.groupBy("node", "path", "prior", "style")
        .agg(F.count("*").alias("pages"), F.sum("share").alias("share"))
        .groupBy("node", "path", "prior")
        .agg(
            F.sum(page_count).alias("pages"),
            F.sum("share").alias("share"),
            F.count("style").alias("styles"),
            (F.sum(page_count * F.log(page_count)) / F.sum(page_count)).alias(
                "style_spread"
            ),
        )
    )
    content_stats = (
        occurrences.select("node", F.inline("phrases"))
        .groupBy("node", "phrase", "length")
        .agg(F.count("*").alias("pages"))
        .groupBy("node")
        .agg(
            (F.sum(length * F.log(page_count)) / F.sum(length)).alias("phrase_spread"),
            F.sum(length * page_count).alias("characters"),
        )
    )
    redundancy = F.try_divide(
        F.coalesce("phrase_spread", "style_spread"), F.log(page_count)
    )
    importance = F.coalesce(
        "prior", F.round(1 - redundancy, _ROUNDING_DIGITS), F.lit(1.0)
    )
    tree = node_stats.join(content_stats, "node", "left").withColumn(
        "importance", importance
    )
    return tree.drop("style_spread", "phrase_spread")


def _find_noise_nodes(tree: DataFrame, min_importance: float) -> DataFrame:
    """Return the content nodes that belong to a low-importance branch."""
    is_content = F.col("styles") == 0
    is_important_content = is_content & (F.col("importance") >= min_importance)
    node_weight = F.when(is_content, 1.0).otherwise(
        1 - F.pow(F.lit(ATTENUATION), "styles")
    )
    node_ancestors = tree.select(
        "node",
        "prior",
        is_content.alias("is_content"),
        (node_weight * F.col("importance")).alias("own"),
        F.when(is_important_content, F.col("characters"))
        .otherwise(0)
        .alias("own_characters"),
        F.posexplode("path").alias("depth", "branch"),
    )
    branch_roots = tree.select(
        F.col("node").alias("branch"), "pages", "share", "styles"
    )
    branches = (
        node_ancestors.join(branch_roots, "branch")
        .withColumn("weight", _weight_in_branch())
        .groupBy("branch", "pages")
        .agg(
            F.sum(F.col("weight") * F.col("own")).alias("composite"),
            F.sum("own_characters").alias("own_characters"),
            F.count_if(F.col("prior") == 1).alias("declared"),
        )
    )
    noise_branches = materialize(
        branches.where(
            (F.round("composite", _ROUNDING_DIGITS) < min_importance)
            & (F.col("own_characters") < MIN_OWN_CHARACTERS * F.col("pages"))
            & (F.col("declared") == 0)
        ).select("branch")
    )
    # If the root itself is noise, the site has no content to distinguish from its boilerplate.
    return (
        node_ancestors.where("is_content")
        .join(noise_branches, "branch")
        .groupBy("node", "prior")
        .agg(F.min("depth").alias("highest"))
        .where((F.col("highest") > 0) | (F.col("prior") == 0))
        .select("node")
    )


def _weight_in_branch() -> Column:
    """Return the weight of a node's own importance in an ancestor branch's composite importance.

    Each level up multiplies the weight by the child's mean share of its parent and by the
    attenuation raised to the parent's style count. Unrolling the recursion this way handles any
    depth in a single pass.
    """
    bottom_up_window = Window.partitionBy("node").orderBy(F.desc("depth"))
    child_log_share = F.lag(F.log("share")).over(bottom_up_window)
    log_factor = (
        child_log_share - F.log("pages") + F.col("styles") * math.log(ATTENUATION)
    )
    return F.exp(F.sum(F.coalesce(log_factor, F.lit(0.0))).over(bottom_up_window))
