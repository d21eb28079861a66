from __future__ import annotations

import json

import pyarrow.parquet as pq
from stationflow.cli import API_KEY_ENV_VAR, main
from tests.builders import column, document


def test_end_to_end_from_json_files_to_hourly_rows(spark, tmp_path, capsys):
    store_path = str(tmp_path / "store")
    output_path = str(tmp_path / "result")
    (tmp_path / "1.json").write_text(
        json.dumps(document([0, 10, 60], dd_10=[350, 10, 90]))
    )
    commands = [
        ["setup", store_path],
        ["ingest", store_path, str(tmp_path / "*.json"), "--json-files"],
        ["refresh", store_path, "--start", "2025-02-01", "--end", "2025-02-17T01:00"],
        ["policy", store_path, "--at", "2100-01-01"],
        ["refresh", store_path, "--changed-only"],
        ["compact", store_path, "--before", "2025-02-18"],
        ["audit", store_path],
        ["preview", store_path],
        ["hourly", store_path, "--ids", "1", "--output", output_path],
    ]
    assert [main(command, spark) for command in commands] == [0] * len(commands)
    assert "350.0" in capsys.readouterr().out
    assert column(spark.read.parquet(output_path), "dd_10", "hour_bucket") == [180, 90]


def test_runs_query_by_name(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(["query", "preview_readings", sample_dir, "--output", output_path], spark)
        == 0
    )
    assert spark.read.parquet(output_path).count() == 25


def test_invalid_commands_log_error_and_return_nonzero_exit_code(
    spark, store, caplog, monkeypatch
):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    api_args = [
        "--stations",
        "1",
        "--start",
        "2025-02-17T00:00:00Z",
        "--url",
        "https://w.example/",
    ]
    error_cases = {
        "no store": ["preview", f"{store.path}-mistyped"],
        "no whole hour": [
            "refresh",
            store.path,
            "--start",
            "2025-02-02",
            "--end",
            "2025-02-01",
        ],
        API_KEY_ENV_VAR: ["daily", store.path, *api_args],
    }
    for expected_message, command in error_cases.items():
        assert main(command, spark) == 1
        assert expected_message in caplog.text
