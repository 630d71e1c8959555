"""End-to-end tests that run CLI commands in sequence against a small data lake."""

import json

import pytest

from rxledger.cli import build_parser, main
from rxledger.runtime import records_to_dataframe
from rxledger.schema import SEGMENT_TYPES, to_ddl
from tests.builders import (
    HEADER,
    add_file,
    make_request_log,
    make_claim,
    make_delivery,
    make_csv_line,
    make_claim_lines,
    add_sequential_ids,
    make_request,
    make_revision,
)


@pytest.fixture
def run(spark, lake, tmp_path, capsys):
    """Return a CLI runner that expands the TABLES, LAKE, MODEL, OUTPUT and STREAM placeholders into common options."""
    claims = [
        make_claim(str(npi), cost=50.0 * npi, claims=npi % 4 + 1)
        for npi in range(1, 21)
    ]
    add_file(tmp_path, "raw_claims", add_sequential_ids([*claims, make_claim("1")]))
    add_file(tmp_path, "claim_revisions", [make_revision(1, 1, npi="99", state="NY")])
    add_file(tmp_path, "claim_files", [make_delivery(1, 2020), make_delivery(2, 2021)])
    add_file(
        tmp_path,
        "claim_lines",
        make_claim_lines({1: [make_csv_line(), make_csv_line(npi="2")]}),
    )
    add_file(
        tmp_path, "cost_requests", make_request_log("request_id", [make_request(), {}])
    )
    add_file(
        tmp_path,
        "cost_request_batches",
        make_request_log("batch_id", [{"requests": [make_request(), {}]}]),
    )

    def run_command(command_line: str):
        command, *args = command_line.split()
        placeholders = {
            "TABLES": ["--tables", tmp_path],
            "LAKE": ["--root", lake.root, "--database", lake.database],
            "MODEL": ["--model", tmp_path / "model"],
            "OUTPUT": ["--output", tmp_path / command],
            "STREAM": [
                "--tables",
                tmp_path,
                "--checkpoint",
                tmp_path / f"{command}-checkpoint",
            ],
        }
        main(
            [
                command,
                *(str(part) for arg in args for part in placeholders.get(arg, [arg])),
            ]
        )
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_file_ingestion_commands(run):
    assert [manifest["line_count"] for manifest in run("land TABLES LAKE")] == [2, 0]
    assert [audit_result["matches"] for audit_result in run("audit TABLES LAKE")] == [
        True,
        True,
    ]
    assert [
        load_summary["output_rows"]
        for load_summary in run("load TABLES LAKE --years 2020")
    ] == [2]
    reports = run("report-landed LAKE OUTPUT --years 2020")
    assert [report["reported_spend"] for report in reports] == [200, 200, 0, 200, 0]


def test_curation_commands(run):
    assert run("curate TABLES LAKE")["output_rows"] == 20
    assert run("quarantine TABLES LAKE") == {"duplicate": 1}
    assert run("profile LAKE") == {"prescribers": 20}
    assert run("merge TABLES LAKE") == {"changed_states": ["NY"]}
    assert run("refresh-profiles TABLES LAKE") == {"inserted": 1, "unchanged": 20}
    assert [report["row_count"] for report in run("report-curated LAKE OUTPUT")] == [
        1,
        2,
        0,
        1,
        0,
    ]
    assert run("query state_summary TABLES OUTPUT")["rows"] == 1


def test_search_reads_only_stored_segments(run, lake):
    with pytest.raises(FileNotFoundError, match="no table"):
        run("search LAKE")
    prescribers = [
        ("1", "O'Hara", "CA", 5),
        ("2", "o'dell", "NY", 9),
        ("3", "O'Neil", "TX", 7),
        ("4", None, "NY", 8),
    ]
    columns = (
        "prescriber_npi",
        "prescriber_last_name",
        "prescriber_state",
        "total_spend",
    )
    records = [dict(zip(columns, prescriber)) for prescriber in prescribers]
    lake.segments(2023).overwrite(
        records_to_dataframe(lake.spark, records, to_ddl(SEGMENT_TYPES))
    )
    assert [
        match["prescriber_npi"] for match in run("search LAKE --text O' --states CA NY")
    ] == ["2", "1"]
    assert [match["prescriber_npi"] for match in run("search LAKE --top 2")] == [
        "2",
        "4",
    ]


def test_train_csv_accepts_reordered_columns(run, tmp_path):
    path = tmp_path / "claims.csv"
    records = [f"{100 + 900 * (n % 2)},x,drug {n % 2},1" for n in range(60)]
    path.write_text("\r\n".join(["Tot_Drug_Cst,Extra,Gnrc_Name,Tot_Clms", *records]))
    model_info = run(f"train-csv MODEL --csv {path} --trees 40 --folds 0")
    assert (
        model_info["status"],
        model_info["prepared_rows"],
        model_info["data_source"],
    ) == ("trained", 60, str(path))
    assert model_info["r2"] > 0.99


def test_cost_model_commands(spark, run, tmp_path):
    model_info = run("train TABLES MODEL --trees 2 --folds 0")
    assert (
        model_info["settings"]["trees"] == 2 and run("model-info MODEL") == model_info
    )
    assert run("score-requests TABLES MODEL OUTPUT") == {"success": 1, "rejected": 1}
    assert run("score-batches TABLES MODEL OUTPUT") == {"invalid": 1}
    assert run("stream-items STREAM MODEL OUTPUT") is None
    assert (
        spark.read.parquet(
            str(tmp_path / "stream-items" / "streamed_item_responses")
        ).count()
        == 2
    )


def test_csv_import_commands(run, tmp_path):
    path = tmp_path / "claims.csv"
    path.write_text(f"{HEADER}\n{make_csv_line()}\n")
    assert run(f"deliver TABLES --year 2020 --csv {path}") == {"file_id": 3}
    assert run(f"import --tables {tmp_path}/imported --csv {path}") == {"rows": 1}
    reports = run(f"report-raw --tables {tmp_path}/imported OUTPUT --row-mean")
    assert [report["row_count"] for report in reports] == [1, 1, 0, 1, 0]


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["query", "nonsense", "--tables", "in", "--output", "out"]
        )
    assert "invalid choice" in capsys.readouterr().err
