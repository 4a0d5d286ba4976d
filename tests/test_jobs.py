"""End-to-end CLI tests, starting from vendor responses for a synthetic market with known themes."""

import shlex
from itertools import count, groupby
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal, collect_rows, query_rows
from tests.markets import (
    SYNTHETIC_THEMES,
    bar,
    to_csv_payload,
    generate_synthetic_market,
    make_response,
    session,
    write_market,
)
from themetide.cli import STREAMS, main
from themetide.queries import all_queries
from themetide.queries.reports import (
    MEMBER_LISTS_SQL,
    SIGNAL_TIMELINE_SQL,
    THEME_TOP_STOCKS_SQL,
)
from themetide.queries.signals import CLUSTER_SIGNALS_SQL
from themetide.sources.workspace import Workspace


def run(command: str) -> int:
    return main(shlex.split(command))


def list_version_files(workspace) -> set[Path]:
    return set(Path(workspace.folder).glob("*/_versions/*.json"))


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> str:
    """Write the synthetic market as raw, not yet ingested vendor responses and return its directory."""
    tables = generate_synthetic_market()
    response_ids = count()
    responses = [
        make_response(next(response_ids), ticker, dataset, to_csv_payload(list(rows)))
        for dataset, name in [("ohlcv", "price_bars"), ("investor", "investor_flows")]
        for ticker, rows in groupby(tables.pop(name), lambda row: row.ticker)
    ]
    failure = make_response(
        next(response_ids), "999999", "ohlcv", None, error="refused"
    )
    return write_market(
        tmp_path_factory.mktemp("landed"),
        vendor_responses=[*responses, failure],
        **tables,
    )


@pytest.fixture(scope="module")
def finished(spark, landed, tmp_path_factory) -> Workspace:
    workspace = Workspace(spark, tmp_path_factory.mktemp("finished"))
    assert (
        run(
            f"run --market {landed} --workspace {workspace.folder} --n-clusters 5 --n-trees 5"
        )
        == 0
    )
    assert run(f"names --market {landed} --workspace {workspace.folder}") == 0
    return workspace


def test_full_run_saves_output_of_every_stage(finished, planted_folder):
    assert dict(collect_rows(finished.load_cluster_map())) == SYNTHETIC_THEMES
    assert_rows_equal(
        finished.load_signals(), query_rows(planted_folder, CLUSTER_SIGNALS_SQL)
    )
    assert finished.load_model().settings.n_trees == 5
    assert_rows_equal(
        finished.load_report("fold_report").select("fold").distinct(),
        [(fold,) for fold in range(1, 6)],
    )


def test_predict_does_not_modify_workspace(finished, capsys):
    versions_before = list_version_files(finished)
    assert run(f"predict --workspace {finished.folder}") == 0
    assert "surge_prob" in capsys.readouterr().out
    assert list_version_files(finished) == versions_before


def test_ticker_list_runs_end_to_end_and_dashboard_handles_missing_names(
    landed, workspace, capsys, caplog
):
    path_args = f"--market {landed} --workspace {workspace.folder}"
    tickers = " ".join([*SYNTHETIC_THEMES][::2] * 2)
    assert (
        run(f"run {path_args} --n-trees 2 --fold-order date --tickers {tickers} 999999")
        == 0
    )
    assert "cluster_rank" in capsys.readouterr().out
    for message in (
        "16 tickers were queued",
        "'failed': 1",
        "Grouped 15 tickers",
        "1300 signal rows",
        "Fold 5",
    ):
        assert message in caplog.text

    assert run(f"dashboard {path_args} --n-stocks 3") == 0
    picks = workspace.load_report("dashboard_picks").collect()
    assert len(picks) == 3 and all(pick.issuer_name == pick.ticker for pick in picks)

    assert "Run 'retrain'" not in caplog.text
    assert run(f"adopt-map {path_args}") == run(f"dashboard {path_args}") == 0
    assert "Run 'retrain'" in caplog.text


def test_stages_run_individually(landed, workspace, tmp_path, capsys):
    path_args = f"--market {landed} --workspace {workspace.folder}"
    assert run(f"collect {path_args} --tickers 999999") == 0
    assert "failed" in capsys.readouterr().out
    assert run(f"collect {path_args} --history-end {session(199)}") == 0
    assert (
        run(f"cluster {path_args} --n-clusters 5 --approximate --as-of {session(150)}")
        == 0
    )
    assert run(f"signals {path_args}") == 0
    assert workspace.load_signals().count() == 5 * 200
    assert (
        run(f"train --workspace {workspace.folder} --n-trees 1 --skip-validation") == 0
    )

    assert run(f"top-up {path_args}") == 0
    versions_before = list_version_files(workspace)
    assert run(f"retrain {path_args} --n-trees 2 --n-folds 1") == 0
    updated_outputs = {
        path.parts[-3] for path in list_version_files(workspace) - versions_before
    }
    assert updated_outputs == {"signals", "signal_settings", "model", "fold_report"}

    deliveries_dir = write_market(
        tmp_path / "deliveries", price_bars=[bar("000000", 260)]
    )
    assert run(f"refresh {path_args} --deliveries {deliveries_dir}") == 0
    assert (
        run(f"quarantine {path_args}")
        == run(f"compact --workspace {workspace.folder}")
        == 0
    )
    assert (workspace.load_signals().count(), workspace.quarantine.read().count()) == (
        5 * 260 + 1,
        1,
    )


@pytest.mark.parametrize("name", STREAMS)
def test_each_stream_processes_available_input(
    finished, workspace, awkward_folder, name
):
    path_args = f"--market {awkward_folder} --workspace {workspace.folder}"
    if name == "scores":
        workspace.save_model(finished.load_model())
    assert run(f"adopt-map {path_args}") == 0
    versions_before = list_version_files(workspace)
    assert run(f"stream {name} {path_args} --files-per-batch 1") == 0
    assert list_version_files(workspace) > versions_before


@pytest.mark.parametrize(
    "line, message",
    [
        ("cluster --market {folder}", "No prices are stored"),
        ("collect --market {folder}", "There is no vendor_responses"),
        ("signals --market {folder}", "Run the 'cluster' job first"),
        ("predict", "Run the 'signals' job first"),
        ("dashboard --market {folder}", "Run the 'signals' job first"),
        ("dashboard --market {folder} --n-stocks 21", "3 to 20"),
        ("train --n-trees 0", "n_trees must be at least 1"),
    ],
)
def test_job_reports_missing_input_or_invalid_argument(
    spark, tmp_path, capsys, line, message
):
    assert run(f"{line.format(folder=tmp_path)} --workspace {tmp_path}") == 1
    assert message in capsys.readouterr().err


def test_query_command_writes_full_result(spark, planted_folder, tmp_path):
    assert (
        run(f"query cluster_members --market {planted_folder} --output {tmp_path}/out")
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        query_rows(planted_folder, MEMBER_LISTS_SQL),
    )
    assert all(query.__doc__ for query in all_queries().values())
