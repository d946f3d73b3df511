"""Split CSV files of any size into records in parallel, with support for multiline fields.

Spark reads a multiline CSV file in a single task, because a split may begin inside a quoted field.
This module reads the splits as plain text instead. Running totals over the lines that can open or
close a quoted field, first within each split and then across the splits of each file, determine
which lines belong to the same record. The text of all other lines is never shuffled.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.skew import split_by_bloom_filter
from orderloom.runtime import materialize

# Caps the lines that an unclosed quote can consume. Each further line becomes a separate record.
MAX_RECORD_LINES = 100_000


def is_non_empty_line() -> Column:
    """Return a predicate for text lines that contain more than a line terminator."""
    return ~F.col("value").isin("", "\r")


def split_csv_records(
    text_df: DataFrame,
    get_file_name: Callable[[Column], Column],
    delimiter: str,
    line_sep: str,
    multi_line: bool,
) -> DataFrame:
    """Return each CSV ``record`` with its ``file``, starting ``line`` and ``is_header`` flag.

    ``get_file_name`` maps a URI to a file name. Line numbers start at 1 per file, not per split.
    """
    lines = _number_lines(text_df, get_file_name)
    columns = "file", "line", "is_header", "value"
    if multi_line:
        fragments = materialize(_find_multiline_fragments(lines, delimiter))
        candidates, single_line_records = split_by_bloom_filter(
            lines, fragments, ["row"]
        )
        assembled_records = _assemble_records(
            candidates.join(fragments, "row", "left"), line_sep
        )
        lines = single_line_records.select(*columns).union(
            assembled_records.select(*columns)
        )
    value = F.col("value")
    record = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    return lines.filter(is_non_empty_line()).select(
        *columns[:-1], record.alias("record")
    )


def _file_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("offset")


def _number_lines(
    text_df: DataFrame, get_file_name: Callable[[Column], Column]
) -> DataFrame:
    """Number each file's lines, materialising them since a rescan might split files differently."""
    uri = F.col("_metadata.file_path")
    offset = F.col("_metadata.file_block_start")
    lines = materialize(
        text_df.select(
            F.xxhash64(uri, offset).alias("split"),
            uri.alias("uri"),
            offset.alias("offset"),
            F.monotonically_increasing_id().alias("row"),
            "value",
        ),
        packed=True,
    )
    cumulative_lines = F.sum(F.col("last_row") - F.col("first_row") + 1).over(
        _file_window()
    )
    split_metadata = materialize(
        lines.groupBy("split", "uri", "offset")
        .agg(
            F.min("row").alias("first_row"),
            F.max("row").alias("last_row"),
            F.min(F.when(is_non_empty_line(), F.col("row"))).alias("header_row"),
        )
        .withColumn("file", get_file_name(F.col("uri")))
        .withColumn("shift", cumulative_lines - F.col("last_row"))
        .withColumn(
            "header_row", F.first("header_row", ignorenulls=True).over(_file_window())
        )
        .drop("uri")
    )
    return (
        lines.select("split", "row", "value")
        .join(F.broadcast(split_metadata), "split")
        .withColumn("line", F.col("row") + F.col("shift"))
        .withColumn("is_header", F.col("row").eqNullSafe(F.col("header_row")))
    )


def _find_multiline_fragments(lines: DataFrame, delimiter: str) -> DataFrame:
    """Return the ``row`` id of each line in a multiline record, and the record's ``start`` line."""
    text, row_id = F.col("value"), F.col("row")
    opens_quote = _ends_in_quotes(text, delimiter)
    stays_open = ~text.contains('"') | _ends_in_quotes(
        F.concat(F.lit('"'), text), delimiter
    )
    transitions = lines.filter(
        opens_quote | ~stays_open | (row_id == F.col("first_row"))
    ).withColumns({"opens": opens_quote, "certain": opens_quote == stays_open})

    def is_in_quotes(starts_in_quotes: Column | bool, suffix: str = "") -> Column:
        return F.col(f"opens{suffix}") != (
            ~F.col(f"certain{suffix}") & starts_in_quotes
        )

    def last_record_start(starts_in_quotes: bool) -> Column:
        return F.max(
            F.when(~is_in_quotes(starts_in_quotes, "_before"), F.col("line"))
        ).over(split_window)

    split_window = Window.partitionBy("split").orderBy("row")
    transitions = _accumulate_quote_state(transitions, split_window).withColumns(
        {
            "until": F.coalesce(F.lead("row").over(split_window) - 1, "last_row"),
            "start_if_carried": last_record_start(True),
            "start_if_not": last_record_start(False),
        }
    )

    starts_in_quotes = F.col("carried")
    start_line = F.when(starts_in_quotes, F.col("start_if_carried")).otherwise(
        F.col("start_if_not")
    )
    state_columns = ("opens", "certain", "start_if_carried", "start_if_not")
    split_end_states = transitions.groupBy("split", "file", "offset").agg(
        *(F.max_by(name, "row").alias(name) for name in state_columns)
    )
    preceding_splits = _file_window().rowsBetween(Window.unboundedPreceding, -1)
    split_start_states = (
        _accumulate_quote_state(split_end_states, _file_window())
        .withColumnRenamed("opens_before", "carried")
        .select(
            "split",
            "carried",
            F.max(start_line).over(preceding_splits).alias("earlier_start"),
        )
    )
    last_row_id = F.when(is_in_quotes(starts_in_quotes), F.col("until")).otherwise(
        row_id
    )
    return (
        transitions.join(F.broadcast(split_start_states), "split")
        .filter(
            is_in_quotes(starts_in_quotes, "_before") | is_in_quotes(starts_in_quotes)
        )
        .select(
            F.explode(F.sequence(row_id, last_row_id)).alias("row"),
            F.coalesce(start_line, "earlier_start").alias("start"),
        )
    )


def _ends_in_quotes(line: Column, delimiter: str) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    quoted = r'"(?:[^"]++|"")*+'
    sep = re.escape(delimiter)
    field = rf'(?:{quoted}"|(?!"))(?:(?!{sep}).)*+'
    return line.contains('"') & line.rlike(rf"(?s)\A(?:{field}{sep})*+{quoted}\z")


def _accumulate_quote_state(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Accumulate ``opens`` and ``certain`` over ``order``, and add lagged ``*_before`` columns.

    ``opens`` means a transition that starts outside quotes ends inside them. ``certain`` means its
    end state is independent of its start state; otherwise starting inside quotes inverts it.
    """
    opens_quote = F.col("opens").cast("int")
    open_count = F.col("openings")
    count_before_reset = F.max(F.when(F.col("certain"), open_count - opens_quote)).over(
        order
    )
    quote_state = {
        "opens": (open_count - F.coalesce(count_before_reset, F.lit(0))) % 2 == 1,
        "certain": count_before_reset.isNotNull(),
    }
    return (
        transitions.withColumn("openings", F.sum(opens_quote).over(order))
        .withColumns(quote_state)
        .withColumns(
            {
                f"{name}_before": F.lag(name, 1, False).over(order)
                for name in quote_state
            }
        )
        .drop("openings")
    )


def _assemble_records(lines: DataFrame, line_sep: str) -> DataFrame:
    """Concatenate lines into one row per record. A null ``start`` marks a single-line record."""
    line = F.col("line")
    first_line = F.when(
        line - F.col("start") < MAX_RECORD_LINES, F.col("start")
    ).otherwise(line)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "value")))
    return lines.groupBy("file", first_line.alias("line")).agg(
        F.bool_or("is_header").alias("is_header"),
        F.array_join(sorted_lines["value"], line_sep).alias("value"),
    )
