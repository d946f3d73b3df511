"""Tests for reading and writing CSV. The malformed files are synthetic."""

import csv
import io
import random

import pytest
from pyspark.errors import AnalysisException

from orderloom.columns import POSITION_COLUMNS, SALES_COLUMNS
from orderloom.plans.uploads import load_uploads
from orderloom.runtime import create_literal_df
from orderloom.sources import csv_records
from orderloom.sources.csv_log import (
    LOG_COLUMNS,
    read_csv_log,
    stream_csv_log,
    write_csv_log,
)
from orderloom.sources.schema import BRONZE, QUARANTINE
from orderloom.sources.tables import read_table
from orderloom.sources.uploads import UPLOAD_COLUMNS, read_uploads
from orderloom.streaming.sales import ingest_bronze
from tests.comparing import sort_rows, collect_sorted
from tests.samples import make_raw_log, make_record

HEADER = ",".join(SALES_COLUMNS)
FRAGMENTS = ['""', "\r\n", "NULL", *'",\n\r\\ \t#aé\U0001f4e6']


def random_texts(seed, num_rows, num_columns, fragments=FRAGMENTS):
    rng = random.Random(seed)
    return [
        tuple(
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            for _ in range(num_columns)
        )
        for _ in range(num_rows)
    ]


def empty_as_null(rows):
    return [tuple(None if value == "" else value for value in row) for row in rows]


def make_uploads(spark, file_texts):
    rows = [
        (file_id, "upload.csv", text)
        for file_id, text in enumerate(file_texts, start=1)
    ]
    return create_literal_df(
        spark, rows, "file_id long, file_name string, file_text string"
    )


def parse_with_python_csv(file_id, text):
    body = (text or "").removeprefix("\N{BYTE ORDER MARK}").lstrip("\r\n")
    reader = csv.DictReader(io.StringIO(body, newline=""))
    return [
        (file_id, record_no, *(fields.get(name) or None for name in UPLOAD_COLUMNS))
        for record_no, fields in enumerate(reader, start=1)
    ]


@pytest.fixture
def tiny_splits(spark):
    """Lower the maximum partition size so that files of a few kilobytes span multiple splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, tiny_splits):
    records = random_texts(1, 2000, 6, [*FRAGMENTS, "\0", "\ufeff"])
    records += [(None,) * 6, SALES_COLUMNS, ("x" * 20_000,) * 6, ("line\n" * 2000,) * 6]
    write_csv_log(make_raw_log(spark, records), str(tmp_path / "log"))
    actual = collect_sorted(read_csv_log(spark, str(tmp_path / "log")), *LOG_COLUMNS)
    assert [row[1:] for row in actual] == empty_as_null(records)


def test_stray_quotes_and_ragged_rows_do_not_affect_other_records(
    spark, tmp_path, tiny_splits
):
    block = 'A,d,S,12" tray,2,3\n\nB,d,S,"two\n\n""lines""",2,3,surplus\nC,d,S"\n'
    (tmp_path / "a.csv").write_text(f"\N{BYTE ORDER MARK}{HEADER}\n{block * 400}")
    actual = collect_sorted(
        read_csv_log(spark, str(tmp_path)), *POSITION_COLUMNS, "order_id", "sku"
    )
    expected = [("A", '12" tray'), ("B", 'two\n\n"lines"'), ("C", None)]
    assert [row[3:] for row in actual] == expected * 400


LINE_ENDING_CASES = {
    "mixed.csv": (
        f"{HEADER}\r\nA,d,S,K,1,2\nB,d,S,K,1,3\r\nC,d,S,K,1,4",
        "A K 2|B K 3|C K 4",
    ),
    "empty line.csv": (f"{HEADER}\nD,d,S,K,1,2\r\n\r\nE,d,S,K,1,3\r\n", "D K 2|E K 3"),
    "[quoted]+%.csv": (
        f'{HEADER}\r\nF,d,S,"x\r\ny",1,2\r\nG,d,S,x\ry,1,3',
        "F x\r\ny 2|G x\ry 3",
    ),
}
CR_ONLY_CASES = {
    "old.csv": (f'{HEADER}\rA,d,S,"x\ry",1,2\rB,d,S,K,1,3\r', "A x\ry 2|B K 3")
}


@pytest.mark.parametrize(
    "cases", [LINE_ENDING_CASES, CR_ONLY_CASES], ids=["LF and CRLF", "CR"]
)
def test_batch_split_and_streaming_reads_agree_on_line_endings(
    spark, warehouse, tmp_path, cases
):
    (input_dir := tmp_path / "inbox").mkdir()
    for name, (text, _) in cases.items():
        (input_dir / name).write_bytes(text.encode())
    expected = sort_rows(
        row.split(" ") for _, rows in cases.values() for row in rows.split("|")
    )
    columns = "order_id", "sku", "unit_price"

    assert collect_sorted(read_csv_log(spark, str(input_dir)), *columns) == expected
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 9)
    assert (
        collect_sorted(read_csv_log(small_split_session, str(input_dir)), *columns)
        == expected
    )
    stream_df = stream_csv_log(spark, str(input_dir))
    ingest_bronze(stream_df, warehouse, str(tmp_path / "progress")).awaitTermination()
    assert collect_sorted(warehouse.read(BRONZE), *columns) == expected


def test_unclosed_quote_stops_at_max_record_lines_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 3)
    (tmp_path / "a.csv").write_text(f'{HEADER}\nA\n"B\nC\nD\nE\nF,d\n')
    actual = collect_sorted(
        read_csv_log(spark, str(tmp_path / "a.csv")), "_file", "line_no", "order_id"
    )
    assert actual == [
        ("a.csv", *row) for row in [(2, "A"), (3, "B\nC\nD"), (6, "E"), (7, "F")]
    ]


def test_export_fails_if_directory_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv_log(make_raw_log(spark, [make_record("A")]), str(tmp_path))


@pytest.mark.parametrize("multi_line", [True, False])
def test_records_without_line_numbers_keep_file_order(
    spark, tmp_path, tiny_splits, multi_line
):
    folder = tmp_path / "daily logs é"
    order_ids = iter(range(10_000))
    (folder / "week=2").mkdir(parents=True)
    for name, num_rows in (("a 1.csv", 5), ("b%.csv", 900), ("week=2/a.csv", 70)):
        lines = [
            f"{next(order_ids)};2024-01-07;S1;K1;2;3;north" for _ in range(num_rows)
        ]
        (folder / name).write_text(
            "\r\n".join([f"{HEADER},region".replace(",", ";"), *lines])
        )
    records_df = read_csv_log(spark, str(folder), ";", multi_line)
    actual = collect_sorted(records_df, *POSITION_COLUMNS, "order_id", "region")
    assert [row[3:] for row in actual] == [
        (str(number), "north") for number in range(975)
    ]
    assert len({row[:3] for row in actual}) == 975


def test_records_with_invalid_line_numbers_sort_last_with_unique_positions(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(f"line_no,{HEADER}\n?,A\n?,B\n9,C\n")
    actual = collect_sorted(
        read_csv_log(spark, str(tmp_path)), *POSITION_COLUMNS, "order_id"
    )
    assert actual[0][2:] == (9, "C")
    assert len({row[:3] for row in actual}) == 3


def test_read_rejects_missing_reserved_or_inconsistent_columns(
    spark, tmp_path, tiny_splits
):
    (tmp_path / "a.csv").write_text("order_id,sku\nA,K1\n")
    with pytest.raises(ValueError, match="lacks order_date"):
        read_csv_log(spark, str(tmp_path))

    (tmp_path / "a.csv").write_text(f"{HEADER},Load_No\n")
    with pytest.raises(ValueError, match="reserved name load_no"):
        read_csv_log(spark, str(tmp_path))

    (tmp_path / "a.csv").write_text(f"{HEADER}\nA,2024-01-07,S1,K1,2,3\n")
    (tmp_path / "b.csv").write_text(
        ",".join(SALES_COLUMNS[::-1]) + "\n3,2,K1,S1,2024-01-07,B\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_log(spark, str(tmp_path)).collect()


def test_each_upload_is_parsed_with_its_own_header(spark):
    file_texts = [
        '\ufeffsku,"order_id",other\r\n\r\n"a,""b""\r\nc", A1 ,x,surplus\r\nK2\r\n',
        '\n\norder_id,SKU\n"",K1\n \nback\\,slash\nlone\rreturn',
        None,
        "",
        HEADER,
    ]
    records_df = read_uploads(make_uploads(spark, file_texts))
    assert collect_sorted(records_df, "file_id", "record_no", "order_id", "sku") == [
        (1, 1, " A1 ", 'a,"b"\r\nc'),
        (1, 2, None, "K2"),
        (2, 1, None, None),
        (2, 2, " ", None),
        (2, 3, "back\\", None),
        (2, 4, "lone\rreturn", None),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_uploads_from_python_csv_writer_round_trip(spark, quoting):
    records = [*random_texts(2, 1500, 7), ('"' * 50_000,) * 7]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([UPLOAD_COLUMNS, *records])
    uploads_df = make_uploads(spark, [buffer.getvalue()])
    actual = collect_sorted(read_uploads(uploads_df), "record_no", *UPLOAD_COLUMNS)
    assert [row[1:] for row in actual] == empty_as_null(records)


def test_malformed_uploads_do_not_block_other_uploads(spark):
    file_texts = [
        'order_id,sku\nA,"open\nB,K',
        "sku,sku\n1,2",
        '"',
        'order_id,sku\nA,12" tray\nB,"',
    ]
    actual = collect_sorted(
        read_uploads(make_uploads(spark, [*file_texts, "sku\nfine"])), "file_id", "sku"
    )
    assert {(4, '12" tray'), (5, "fine")} <= set(actual)


def test_loaded_records_keep_source_file_lineage(spark, warehouse):
    valid_csv = f"{HEADER},note\nA,2024-01-07,S1,K1,2,3,urgent\n"
    uploads_df = make_uploads(
        spark, [valid_csv, None, valid_csv, "order_id,sku\nB,K1\n"]
    )
    expected = [
        (1, "upload.csv", 1, 1, 0, 0, 6.0),
        (2, "upload.csv", 0, 0, 0, 0, 0.0),
        (3, "upload.csv", 1, 0, 1, 1, 0.0),
        (4, "upload.csv", 1, 0, 1, 0, 0.0),
    ]
    assert (
        collect_sorted(load_uploads(warehouse, uploads_df.filter("file_id = 1")))
        == expected[:1]
    )
    assert collect_sorted(load_uploads(warehouse, uploads_df)) == expected
    assert collect_sorted(
        warehouse.scan(QUARANTINE), *POSITION_COLUMNS, "_source", "rejection_reason"
    ) == [
        (3, "", 1, "upload.csv", "duplicate_order_id"),
        (4, "", 1, "upload.csv", "unparseable_or_missing_date"),
    ]
    assert ("urgent",) in collect_sorted(warehouse.read(BRONZE), "note")
