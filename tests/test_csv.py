"""Tests for strict CSV parsing and lossless export. The malformed lines are synthetic."""

from __future__ import annotations

import csv
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.types import StringType, StructType

from riskloom.plans.deliveries.files import load_delivery_files
from riskloom.schemas import CONTACTS_RAW_SCHEMA
from riskloom.sources.csv_export import export_csv, read_export
from riskloom.sources.csv_lines import parse_lines
from riskloom.sources.outputs import OutputStore
from riskloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    load_rows,
    collect_sorted_rows,
    settings,
    table,
)


def split_fields(line: str) -> list[str]:
    """Split a line on unquoted commas, i.e. those preceded by an even number of quotes."""
    fields = [""]
    for token in line.split(","):
        if fields[-1].count('"') % 2:
            fields[-1] += "," + token
        else:
            fields.append(token)
    return fields[1:]


def parse_field(field: str, data_type) -> str | int | None:
    is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
    if '"' in (field[1:-1].replace('""', "") if is_quoted else field):
        raise ValueError(field)
    text = field[1:-1].replace('""', '"') if is_quoted else field
    if isinstance(data_type, StringType):
        return text if field else None
    if not text:
        return None
    limit = 2**63 if data_type.simpleString() == "bigint" else 2**31
    if not (
        text.isascii()
        and text.removeprefix("-").isdigit()
        and -limit <= int(text) < limit
    ):
        raise ValueError(field)
    return int(text)


def reference_parse_line(line: str | None, schema: StructType) -> tuple:
    null_row = (None,) * len(schema)
    if line == ",".join(schema.names):
        return "header", *null_row
    try:
        fields = zip(split_fields(line or ""), schema, strict=True)
        return "accepted", *[
            parse_field(field, column.dataType) for field, column in fields
        ]
    except ValueError:
        return "rejected", *null_row


def words(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_parse_lines_matches_reference_parser_on_edge_cases(spark):
    schema = StructType.fromDDL("size int, note string")
    numbers = [
        "+1",
        " 1",
        "1 ",
        "1.0",
        "1e3",
        "١",
        "-0",
        "0" * 40 + "7",
        "2147483647",
        "2147483648",
        "-2147483648",
    ]
    long_lines = [
        '1,"' + '""' * 10_000 + '"',
        '1,"' + 'a""' * 7000,
        '"",' * 7000,
        "9" * 4000 + ",a",
    ]
    lines = [
        None,
        "size,note",
        '"size","note"',
        *words('",1-\n', 6),
        *[f"{n},NULL" for n in numbers],
        *long_lines,
    ]
    parsed_df = parse_lines(
        table(spark, list(enumerate(lines)), "line int, text string"), "text", schema
    )
    assert [
        row[1:] for row in collect_sorted_rows(parsed_df.drop("text", "reason"))
    ] == [reference_parse_line(line, schema) for line in lines]


def test_rejected_lines_include_reason(spark):
    expected_reasons = {
        "": "empty line",
        "1;a": "1 fields instead of 2",
        '1,"a': "misplaced or unclosed quote",
        "x,a": "size is not a valid int",
        "1,a": None,
        "size,note": None,
    }
    lines_df = table(spark, [(text,) for text in expected_reasons], "text string")
    parsed_df = parse_lines(
        lines_df, "text", StructType.fromDDL("size int, note string")
    )
    assert {row.text: row.reason for row in parsed_df.collect()} == expected_reasons


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"], indirect=True)
def test_delivery_load_is_idempotent_and_accounts_for_every_line(
    spark, tables, tmp_path
):
    lines = sorted(load_rows(tables, "contact_lines"), key=lambda line: line["line_id"])
    expected = {
        line["line_id"]: reference_parse_line(line["line_text"], CONTACTS_RAW_SCHEMA)
        for line in lines
    }
    load_delivery_files(spark, tables, str(tmp_path))
    assert collect_sorted_rows(load_delivery_files(spark, tables, str(tmp_path))) == [
        (key, *row) for key, row in expected.items()
    ]

    accepted_df = read_table(spark, str(tmp_path), "contacts_raw", exact=True)
    assert Counter(collect_sorted_rows(accepted_df)) == Counter(
        row[1:] for row in expected.values() if row[0] == "accepted"
    )
    quarantined_rows = collect_sorted_rows(
        OutputStore(spark, str(tmp_path)).read("quarantine")
    )
    rejected_rows = [
        tuple(line.values())
        for line in lines
        if expected[line["line_id"]][0] == "rejected"
    ]
    assert [row[:-1] for row in quarantined_rows] == rejected_rows
    assert all(row[-1] for row in quarantined_rows)
    counts = Counter(
        (line["file_name"], expected[line["line_id"]][0]) for line in lines
    )
    assert collect_sorted_rows(
        OutputStore(spark, str(tmp_path)).read("file_counts")
    ) == [
        (
            file,
            counts[file, "accepted"],
            counts[file, "rejected"],
            counts[file, "header"],
        )
        for file in sorted({line["file_name"] for line in lines})
    ]


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    valid_line = (
        "7,40,admin.,single,primary,no,5,no,no,cellular,5,may,60,1,-1,0,unknown,no"
    )
    contents = {
        "a.csv": [
            ",".join(CONTACTS_RAW_SCHEMA.names),
            *[valid_line, valid_line, "cut,short", ""] * 40,
        ],
        "b.csv": ["x"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text(
            "".join(f"{line}\r\n" for line in lines), newline=""
        )
    output_dir = str(tmp_path / "output")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        load_delivery_files(spark, str(tmp_path), output_dir, files=f"{tmp_path}/*.csv")

    quarantined_rows = OutputStore(spark, output_dir).read("quarantine").collect()
    assert sorted(
        (Path(row.file_name).name, row.line_no, row.line_text)
        for row in quarantined_rows
    ) == [
        (name, line_no, line)
        for name, lines in contents.items()
        for line_no, line in enumerate(lines, start=1)
        if line.count(",") != 17
    ]
    assert read_table(spark, output_dir, "contacts_raw").count() == 80


def test_export_round_trips_arbitrary_text(spark, tmp_path):
    texts = [None, "NULL", "x" * 100_000, *words('",\n\r \\\0\ufeff#😀', 3)]
    rows = [(text, index / 3, text) for index, text in enumerate(texts)]
    df = table(spark, rows, "first string, x double, last string")
    export_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)


def test_export_overwrites_previous_output_with_standard_csv(spark, tmp_path):
    export_csv(table(spark, [(1, "old")], "id int, note string"), str(tmp_path))
    new_df = table(spark, [(2, 'a "b",\nc')], "id int, note string")
    [csv_path] = Path(export_csv(new_df, str(tmp_path))).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert list(csv.reader(csv_file)) == [["id", "note"], ["2", 'a "b",\nc']]
    assert_same_rows(read_export(spark, str(tmp_path), new_df.schema), new_df)
