"""Read and write the sales log as CSV files with a common header.

A round trip preserves every value, including padding, quotes and line breaks. The only exception
is the empty string, which is indistinguishable from null and is read back as null.

The same reader handles files of any size, in batch and streaming. Outside quotes, LF or CRLF
terminates a record, the two may be mixed, and empty lines are skipped. A lone CR is treated as
data, unless it terminates the header, in which case it is the line separator.
"""

import csv
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderloom.columns import AUDIT_COLUMNS, SALES_COLUMNS
from orderloom.operators.positions import FIRST_LOG_SEGMENT, LAST_LOG_SEGMENT
from orderloom.sources import files
from orderloom.sources.csv_records import split_csv_records, is_non_empty_line
from orderloom.sources.schema import LOAD_PARTITION_COLUMNS

LOG_COLUMNS = ("line_no", *SALES_COLUMNS)
_RESERVED_COLUMNS = (*AUDIT_COLUMNS, "load_no", *LOAD_PARTITION_COLUMNS, "_place")

# RFC 4180: a quote inside a field is doubled, and neither backslash nor NUL escapes anything.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FILES_PER_BATCH = 10_000

# Gzip is not splittable, so a large export is written as multiple files.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": 500_000,
}
_MAX_HEADER_LENGTH = 2**16
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def write_csv_log(
    df: DataFrame, output_dir: str, append: bool = False, gzip: bool = False
) -> None:
    """Write records to a new directory, or ``append`` to an existing one. Never overwrites data."""
    writer = df.write.options(
        **CSV_OPTIONS, **_GZIP_OPTIONS if gzip else {}, header=True, lineSep="\n"
    )
    writer.csv(output_dir, mode="append" if append else "errorifexists")


def write_plain_csv_log(log_df: DataFrame, output_dir: str, gzip: bool = False) -> None:
    """Write only the six sales columns, sorted by ``line_no`` within and across files."""
    write_csv_log(
        log_df.orderBy("line_no").select(*SALES_COLUMNS), output_dir, gzip=gzip
    )


def read_csv_log(
    spark: SparkSession, path: str, delimiter: str = ",", multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or directory tree as strings, adding position columns and keeping any extras.

    Records are ordered by the ``line_no`` column if present, otherwise by relative file path and
    then by position in the file. A file whose header differs from the others fails the job rather
    than shifting values between columns.

    Disable ``multi_line`` to skip multiline detection when no field contains a line break.
    """
    return _read_files(spark, [path], path, delimiter, multi_line)


def stream_csv_log(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the paths of files arriving under a directory, for use with ``read_file_batch``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    listing = reader.load(
        input_dir, "binaryFile", _FILE_LISTING_SCHEMA, maxFileAge="36500d"
    )
    return listing.select("path", F.lit(input_dir).alias("folder"))


def read_file_batch(spark: SparkSession, batch_df: DataFrame) -> DataFrame | None:
    """Read a ``stream_csv_log`` micro-batch as ``read_csv_log`` would, or return None if empty."""
    new_files = batch_df.collect()
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in new_files
    ]
    return (
        _read_files(spark, escaped_paths, new_files[0].folder, ",", True)
        if new_files
        else None
    )


def _read_files(
    spark: SparkSession, paths: list[str], root: str, delimiter: str, multi_line: bool
) -> DataFrame:
    read_lines = partial(spark.read.text, paths, recursiveFileLookup=True)
    text_df, line_sep = read_lines(lineSep="\n"), "\n"
    first_line = _first_line(text_df) or delimiter.join(SALES_COLUMNS)
    header_line, _, rest = first_line.partition("\r")
    if rest:
        text_df, line_sep = read_lines(lineSep="\r"), "\r"

    header = next(csv.reader([header_line], delimiter=delimiter))
    columns = [name.lower() for name in header]
    if missing := [name for name in SALES_COLUMNS if name not in columns]:
        raise ValueError(f"The header of {root} lacks {', '.join(missing)}.")
    if reserved := [name for name in _RESERVED_COLUMNS if name in columns]:
        raise ValueError(f"The header of {root} uses the reserved name {reserved[0]}.")

    get_file_name = partial(_relative_path, files.absolute_path(spark, root))
    records = split_csv_records(text_df, get_file_name, delimiter, line_sep, multi_line)
    return _with_position_columns(
        _parse_records(records, header, delimiter), numbered="line_no" in columns
    )


def _first_line(text_df: DataFrame) -> str | None:
    first_splits = text_df.filter(
        (F.col("_metadata.file_block_start") == 0) & is_non_empty_line()
    )
    first_row = first_splits.select(F.substring("value", 1, _MAX_HEADER_LENGTH)).first()
    return first_row and first_row[0]


def _relative_path(root: str, uri: Column) -> Column:
    encoded_path = F.regexp_replace(uri, "^[^:]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return (
        F.when(path == root, F.substring_index(path, "/", -1))
        .when(path.startswith(f"{root}/"), F.substr(path, F.lit(len(root) + 2)))
        .otherwise(path)
    )


def _parse_records(
    records: DataFrame, header: Sequence[str], delimiter: str
) -> DataFrame:
    """Parse CSV records into columns, validating and then dropping the header rows."""

    def parse_fields(record: Column, names: Sequence[str]) -> Column:
        fields = (
            StructField(name or f"_c{i}", StringType()) for i, name in enumerate(names)
        )
        schema = F.lit(StructType(list(fields)).toDDL())
        return F.from_csv(record, schema, {**CSV_OPTIONS, "sep": delimiter})

    # Parse one extra field to detect headers with too many columns.
    expected = [*(name.lower() or None for name in header), None]
    header_matches = parse_fields(F.lower("record"), [""] * len(expected)) == F.struct(
        *(F.lit(name).cast("string").alias(f"_c{i}") for i, name in enumerate(expected))
    )
    header_error = F.raise_error(
        F.concat(F.lit("CSV header does not conform in "), "file")
    )
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    values = F.inline(F.array(parse_fields(F.col("record"), header)))
    return records.filter(is_data).select(
        F.struct("file", "line").alias("_place"), values
    )


def _with_position_columns(df: DataFrame, numbered: bool) -> DataFrame:
    """Cast the position columns, falling back to the record's position in its file.

    Records with an unparseable line number sort after the rest of the log, in file order.
    """
    segment, source = (
        F.col(name) if name in df.columns else F.lit(None)
        for name in ("_segment", "_source")
    )
    line_no = (F.col("line_no") if numbered else F.lit(None)).try_cast("long")
    log_segment = F.when(line_no.isNull() & numbered, LAST_LOG_SEGMENT).otherwise(
        FIRST_LOG_SEGMENT
    )
    position_columns = {
        "line_no": F.coalesce(line_no, "_place.line"),
        "_segment": F.coalesce(segment.try_cast("long"), log_segment),
        "_file": F.when(line_no.isNull(), F.col("_place.file")).otherwise(""),
        "_source": source.cast("string"),
    }
    return df.withColumns(position_columns).drop("_place")
