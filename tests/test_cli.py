"""End-to-end CLI tests, from the initial load of a source to its deletion."""

import pytest

from barlake import Lake
from barlake.cli import main
from tests.support import write_tables


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command against a temporary lake, assert its exit code and return stdout and stderr."""

    def run_command(command, expected_code=0):
        exit_code = main([*command.split(), "--lake", str(tmp_path / "lake")], spark)
        captured = capsys.readouterr()
        assert exit_code == expected_code, captured.err
        return captured.out + captured.err

    return run_command


def test_source_lifecycle(spark, tmp_path, run):
    rows = [
        (n, 1, "stock", symbol, "20240102 09:30:00", *[1.0] * 5)
        for n, symbol in enumerate("AB")
    ]
    landing = write_tables(
        tmp_path / "in", broker_bars=rows, universe=[("broker", "stock", "A", 0)]
    )
    load_args = f"--landing {landing} --start 2024-01-01 --end 2024-01-02"

    assert "no source" in run(f"update --source broker {load_args}", expected_code=1)
    assert "loaded" in run(f"add --source broker {load_args}")
    assert "already has" in run(f"add --source broker {load_args}", expected_code=1)
    assert "loaded" in run(f"update --source broker --symbols B {load_args}")
    assert "loaded" in run(f"refresh {load_args}")
    assert "loaded" in run(f"backfill --source broker {load_args}")
    assert Lake(spark, str(tmp_path / "lake")).bars().count() == 2
    assert "hour_bar" in run("derive")
    assert "2024-01-02 09:30" in run("info --source broker --bar-type min_bar")
    assert "0 bars were left out" in run(f"export --source broker --to {tmp_path}/star")
    assert "0 bars were left out" in run(
        f"export --start 2024-01-03 --to {tmp_path}/later"
    )
    assert (tmp_path / "star/ohlcv_bar").exists() and not (
        tmp_path / "later/ohlcv_bar"
    ).exists()
    assert (
        run(f"audit-export --to {tmp_path}/star").split()[-7:]
        == "broker min_bar 2 2 0 0 0".split()
    )
    assert (
        run(f"audit-export --to {tmp_path}/later").split()[-7:]
        == "broker min_bar 2 0 2 0 0".split()
    )
    assert "n_selected" in run("features")
    assert "added" in run(f"sync --to {tmp_path}/replica")
    assert run("compact") == ""
    assert "period=2024-01-02" in run("unused")
    assert "must be confirmed" in run("delete --source broker", expected_code=1)
    assert "source=broker" in run("delete --source broker --yes")
    assert Lake(spark, str(tmp_path / "lake")).sources() == []


def test_migrate_succeeds_and_refresh_reports_failure(tmp_path, run):
    landing = write_tables(
        tmp_path / "in", legacy_files=[("old/broker_data_menu.yaml", b"stock: [A]")]
    )
    assert "0 files were left out" in run(f"migrate --landing {landing} --old-lake old")
    assert "failed" in run(f"refresh --landing {tmp_path}/absent", expected_code=1)
