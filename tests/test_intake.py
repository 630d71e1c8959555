"""Tests for ingesting a plain CSV file into the input tables."""

import pytest

from rxledger.plans.intake import add_delivery, import_claims
from rxledger.sources.deliveries import get_latest_deliveries
from rxledger.sources.tables import read_table
from tests.builders import HEADER, make_csv_line
from tests.compare import index_by, rows


def write_csv(path, lines) -> str:
    path.write_bytes("".join(f"{line}\r\n" for line in [HEADER, *lines]).encode())
    return str(path)


def read_sorted_rows(spark, tables_dir, table: str, key: str) -> list[dict]:
    return [
        row
        for _, row in sorted(
            index_by(key, rows(read_table(spark, str(tables_dir), table))).items()
        )
    ]


def test_row_ids_preserve_file_order_across_splits(tiny_partitions, tmp_path):
    path = write_csv(
        tmp_path / "claims.csv", [make_csv_line(cost=i) for i in range(200)]
    )
    assert import_claims(tiny_partitions, path, str(tmp_path)) == 200
    assert len(list(tmp_path.glob("raw_claims.parquet/*.parquet"))) > 1
    claims = read_sorted_rows(tiny_partitions, tmp_path, "raw_claims", "row_id")
    assert [row["tot_drug_cst"] for row in claims] == list(range(200))


def test_second_delivery_becomes_latest_and_appends_lines(tiny_partitions, tmp_path):
    first_lines = ["", HEADER, *(make_csv_line(cost=i) for i in range(50))]
    second_lines = [make_csv_line(), "  "]
    for file_id, lines in enumerate([first_lines, second_lines], start=1):
        path = write_csv(tmp_path / f"{file_id}.csv", lines)
        assert add_delivery(tiny_partitions, path, str(tmp_path), 2020) == file_id
    [latest] = get_latest_deliveries(
        read_table(tiny_partitions, str(tmp_path), "claim_files")
    )
    assert (latest.file_id, latest.file_name, latest.header) == (2, "2.csv", HEADER)
    stored_rows = read_sorted_rows(tiny_partitions, tmp_path, "claim_lines", "line_id")
    assert [row["line_text"] for row in stored_rows] == first_lines + second_lines
    assert [row["file_id"] for row in stored_rows] == [1] * len(first_lines) + [
        2
    ] * len(second_lines)


def test_import_rejects_directory_with_multiple_files(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        write_csv(tmp_path / name, [make_csv_line()])
    with pytest.raises(ValueError, match="single file"):
        import_claims(spark, str(tmp_path), str(tmp_path / "tables"))
