"""Tests for CSV parsing against Python's csv module. The lines are synthetic, and many are intentionally malformed."""

import csv
import io
import random

import pytest

from rxledger.schema import RAW_COLUMNS, RAW_MEASURES
from rxledger.sources.claim_csv import (
    parse_typed_lines,
    scan_header_csv,
    scan_typed_csv,
    write_lines,
)
from tests.builders import HEADER, to_dataframe, make_csv_line, make_claim_lines
from tests.compare import assert_same_rows, rows


@pytest.fixture
def read_both_ways(spark, tmp_path):
    """Return a function that parses CSV lines both from files and from a column, returning both results."""

    def read(lines: list[str]) -> list[list[dict]]:
        lines_df = to_dataframe(spark, "claim_lines", make_claim_lines({1: lines}))
        path = str(tmp_path / "claims.csv")
        write_lines(lines_df, HEADER, path)
        return [rows(scan_typed_csv(spark, path)), rows(parse_typed_lines(lines_df))]

    return read


def to_csv_line(fields: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def test_correctly_quoted_fields_round_trip(read_both_ways):
    rng = random.Random(6)
    records = [
        [
            str(i),
            *(
                "".join(rng.choices('a ,"\\\t\r\n#é\xa0', k=rng.randrange(5)))
                for _ in range(rng.randrange(26))
            ),
        ]
        for i in range(2_000)
    ]
    lines = [
        to_csv_line(record, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for record in records
    ]
    padded = [
        dict(zip(RAW_COLUMNS, record + [""] * len(RAW_COLUMNS))) for record in records
    ]
    expected = [
        {
            name: None if name in RAW_MEASURES else text or None
            for name, text in row.items()
        }
        for row in padded
    ]
    for actual in read_both_ways(lines):
        assert_same_rows(actual, expected)


def test_malformed_line_yields_one_row_without_affecting_adjacent_lines(read_both_ways):
    malformed_lines = [
        '1,"never closed',
        '2,"a"b,c"d',
        "3," + "x" * 1_000_000,
        "4" + "," * 50_000,
        '5,"',
        "6,\0,7",
    ]
    for actual in read_both_ways(
        [
            line
            for malformed in malformed_lines
            for line in (malformed, make_csv_line(npi="sound"))
        ]
    ):
        assert sorted(row["prscrbr_npi"] for row in actual) == [
            *"123456",
            *["sound"] * 6,
        ]
        assert {
            row["tot_drug_cst"] for row in actual if row["prscrbr_npi"] == "sound"
        } == {100}


def test_skips_only_empty_and_space_only_lines(read_both_ways):
    from_files, from_column = read_both_ways(
        ["", "  ", "\t", " \t ", "\x1f", make_csv_line(drug='"\n"')]
    )
    assert sorted(row["prscrbr_npi"] for row in from_files) == [
        "\t",
        "\x1f",
        " \t ",
        "1",
    ]
    assert_same_rows(from_column, from_files)


def test_reads_file_with_crlf_and_byte_order_mark(spark, tmp_path):
    path = tmp_path / "claims.csv"
    record = make_csv_line(npi="007", brand="NA", ge65_bene_sprsn_flag="*")
    path.write_bytes(f"{HEADER}\r\n{record}\r\n".encode("utf-8-sig"))
    [typed_row] = scan_typed_csv(
        spark, str(path), check_header=True, line_end=None
    ).collect()
    [header_mapped_row] = scan_header_csv(spark, str(path), line_end=None).collect()
    assert (
        typed_row.prscrbr_npi,
        typed_row.brnd_name,
        typed_row.ge65_bene_sprsn_flag,
    ) == ("007", "NA", "*")
    assert (
        header_mapped_row.prscrbr_npi,
        header_mapped_row.brnd_name,
        header_mapped_row.tot_drug_cst,
    ) == ("007", None, 100.0)


def test_reordered_header_fails_only_when_header_check_is_enabled(spark, tmp_path):
    path = tmp_path / "claims.csv"
    path.write_text(f"{','.join(reversed(RAW_COLUMNS))}\n{make_csv_line()}\n")
    assert len(scan_typed_csv(spark, str(path)).collect()) == 1
    with pytest.raises(Exception, match="header does not conform"):
        scan_typed_csv(spark, str(path), check_header=True).collect()
