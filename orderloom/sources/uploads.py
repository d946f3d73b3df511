"""Parse uploaded CSV files, each with its own header.

Spark's CSV source applies one header to all files, but senders reorder, omit and add columns. Each
upload is therefore stored as a single string, split into records, and mapped to columns by name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.columns import SALES_COLUMNS

UPLOAD_COLUMNS = (*SALES_COLUMNS, "note")

# RFC 4180 fields and records. Possessive quantifiers avoid backtracking, and an unescaped quote
# inside a field is treated as a literal character.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_uploads(
    uploads: DataFrame, columns: Sequence[str] = UPLOAD_COLUMNS
) -> DataFrame:
    """Parse ``file_text`` into one row per data record, with 1-based ``record_no`` and ``columns``.

    Other columns of ``uploads`` pass through. Values are not cleansed. Fields that are empty or
    missing from the record or header become null; extra fields and empty lines are dropped.
    """
    passthrough_cols = [name for name in uploads.columns if name != "file_text"]
    header = F.transform(_split_fields(F.get("records", 0)), _unquote)
    positions = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in columns)
    )
    # With a non-outer explode, Spark would infer a non-empty filter that parses every file again.
    records_df = (
        uploads.withColumn("records", _split_records(F.col("file_text")))
        .withColumn("header", header)
        .withColumn("places", positions)
        .select(
            *passthrough_cols,
            "places",
            F.posexplode_outer("records").alias("record_no", "record"),
        )
        .filter(F.col("record_no") > 0)
    )
    # Upload sizes can be heavily skewed, so rebalance the records before splitting them into fields.
    fields_df = records_df.hint("rebalance").withColumn(
        "fields", _split_fields(F.col("record"))
    )
    return fields_df.select(
        *passthrough_cols,
        F.col("record_no").cast("long"),
        *(
            F.nullif(
                _unquote(F.get("fields", F.col("places")[index])), F.lit("")
            ).alias(name)
            for index, name in enumerate(columns)
        ),
    )


def _split_records(text: Column) -> Column:
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD_PATTERN)), "")


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
