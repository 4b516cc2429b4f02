"""Tests that CSV reads return every row or raise an error. Files are synthetic, and malformed ones are intentional."""

import pytest
from pyspark.errors import StreamingQueryException

from rackledger.audit.queries import audit_first_pass
from rackledger.errors import HeaderError, MalformedCsvError
from rackledger.schema import BILLING, TABLES
from rackledger.session import temporary_settings
from rackledger.sources import csv, outputs
from rackledger.sources.csv import read_csv, write_csv
from rackledger.streaming.queries import stream_ledger_totals
from tests.support import assert_same_rows, to_sorted_tuples
from tests.tables import EDGE_CASE_STRINGS, billing_row, create_string_table, usage_row


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read_csv(*contents: str):
        for index, content in enumerate(contents):
            (tmp_path / f"{index}.csv").write_bytes(content.encode())
        return read_csv(spark, str(tmp_path))

    return write_and_read_csv


def test_reads_concatenated_exports_with_mixed_line_endings_and_multiline_values(read):
    first_file = '\N{BYTE ORDER MARK}a,b\r\n1,"x,y"\r\n,z\r\n\r\n"a",b\n2,"two\r\n\nlines"\n"3\n","\n"\r\n'

    df = read(first_file, "", "a,b\n4,\r\n5,last")

    assert df.columns == ["a", "b"]
    expected = [
        ("1", "x,y"),
        ("2", "two\r\n\nlines"),
        ("3\n", "\n"),
        ("4", None),
        ("5", "last"),
        (None, "z"),
    ]
    assert to_sorted_tuples(df) == expected


@pytest.mark.parametrize(
    ("texts", "error", "message"),
    [
        (
            ['a,b\n1,"open\n2,x\n'],
            MalformedCsvError,
            "0.csv has a quote that is never closed",
        ),
        (["a,b\n1,2,3\n4\n5,6\n"], MalformedCsvError, "2 record.* 2 fields.*'1,2,3'"),
        (['a,b\n1,5" disk\n2,3" disk\n'], MalformedCsvError, "badly quoted"),
        (
            ["a,b\n1,2\n", "b,a\n1,2\n"],
            HeaderError,
            "csv doesn't begin with the header",
        ),
        (["a,b\r1,2\r"], HeaderError, "no readable header"),
        ([""], HeaderError, "no readable header"),
    ],
)
def test_rejects_malformed_records_and_invalid_headers(read, texts, error, message):
    with pytest.raises(error, match=message):
        read(*texts)


@pytest.mark.parametrize(
    "texts", [["plain"], EDGE_CASE_STRINGS[:-2]], ids=["plain", "awkward"]
)
def test_large_file_is_split_across_tasks_regardless_of_embedded_newlines(
    spark, tmp_path, texts
):
    rows = [{"id": index, "text": texts[index % len(texts)]} for index in range(5000)]
    source_df = spark.createDataFrame(create_string_table(rows, ["id", "text"]))
    write_csv(source_df.coalesce(1), str(tmp_path))
    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": "5k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    with temporary_settings(spark, small_partition_settings):
        parsed_df = read_csv(spark, str(tmp_path))

    assert len(parsed_df.inputFiles()) > 4
    assert_same_rows(parsed_df, source_df)


def test_unescapes_quotes_in_column_names_and_values(read):
    df = read('"say ""a""",b\n"""",""\n"x"",y",""""""\n')

    assert df.columns == ['say "a"', "b"]
    assert sorted(map(tuple, df.collect())) == [('"', None), ('x",y', '""')]


def test_quoted_value_can_span_multiple_splits_between_unquoted_rows(spark, read):
    unquoted_rows = "1,plain\n" * 2000
    multiline_value = "2,looks like a row\n" * 1000

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "5k"}):
        df = read(f'a,b\n{unquoted_rows}3,"{multiline_value}"\n{unquoted_rows}')

    assert to_sorted_tuples(df.groupBy("a", "b").count()) == [
        ("1", "plain", 4000),
        ("3", multiline_value, 1),
    ]


def test_streaming_accepts_and_rejects_same_files_as_batch(spark, folder_of, tmp_path):
    def build_csv_line(**overrides) -> str:
        return ",".join(
            str(billing_row(**overrides).get(column, "")) for column in BILLING.columns
        )

    source_dir = tmp_path / "in" / "cloud_billing.csv"
    header = ",".join(BILLING.columns)
    source_dir.mkdir(parents=True)
    (source_dir.parent / "resource_inventory.parquet").symlink_to(
        f"{folder_of()}/resource_inventory.parquet"
    )
    multiline_record = build_csv_line(billing_line_id='"two\nlines"')
    (source_dir / "1.csv").write_bytes(
        f"{header}\r\n{build_csv_line()}\r\n{multiline_record}\n{build_csv_line()}\n".encode()
    )

    totals_df = stream_ledger_totals(
        spark, str(source_dir.parent), str(tmp_path / "out")
    )

    assert to_sorted_tuples(totals_df, "ledger_rows", "ledger_cost_usd") == [(3, 300)]
    (source_dir / "2.csv").write_text(f"{header}\n{build_csv_line()},extra\n")
    with pytest.raises(StreamingQueryException, match="don't have 16 fields"):
        stream_ledger_totals(spark, str(source_dir.parent), str(tmp_path / "out"))


@pytest.mark.parametrize("job", [audit_first_pass])
def test_job_parses_each_csv_once_and_reports_read_only_parquet(
    spark, folder_of, monkeypatch, job
):
    parsed_paths = []
    input_files = []
    original_csv_lines = csv.csv_lines
    original_write_csv = outputs.write_csv
    monkeypatch.setattr(
        csv,
        "csv_lines",
        lambda reader, path: parsed_paths.append(path)
        or original_csv_lines(reader, path),
    )
    monkeypatch.setattr(
        outputs,
        "write_csv",
        lambda df, path: input_files.extend(df.inputFiles())
        or original_write_csv(df, path),
    )

    job(spark, folder_of(resource_usage=[usage_row()]))

    assert sorted(path.rpartition("/")[2] for path in parsed_paths) == sorted(
        f"{table.name}.csv" for table in TABLES
    )
    assert input_files and all(path.endswith(".parquet") for path in input_files)
