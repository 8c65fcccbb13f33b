from pathlib import Path

import pytest

from barloom import cli
from barloom.plans.day_history import renumber_one_market
from barloom.sources.reports import get_latest_report_path
from tests.rows import history, make_warrant
from tests.support import assert_rows_equal


def test_options_match_job_signature():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        "harvest_minute_bars --data-dir in --output-dir out --markets 0 10 --sizes 5 --cap 3".split()
    )
    assert (options.output_dir, options.markets, options.sizes, options.cap) == (
        "out",
        ["0", "10"],
        [5],
        3,
    )
    assert (
        parse_args("filing_search --data-dir in --no-final-only".split()).final_only
        is False
    )


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.main(["harvest_year_bars", "--data-dir", "in"])


def test_default_job_is_warrant_screen(spark, land, out, capsys):
    cli.main(
        [
            "--data-dir",
            land(warrant_feed=[make_warrant(1, "W1", issuer="신영")]),
            "--output-dir",
            out,
            "--issuers",
            "신영",
        ]
    )
    assert "W1" in capsys.readouterr().out
    assert get_latest_report_path(spark, out, "warrant_screen")


def test_writes_parquet_to_result_dir(spark, land, out):
    data_dir = land(day_bars=history("A", [1, 2]))
    cli.main(
        [
            "latest_bars_per_code",
            "--data-dir",
            data_dir,
            "--cap",
            "1",
            "--result-dir",
            out,
        ]
    )
    assert_rows_equal(spark.read.parquet(out).select("close_price"), [(2,)])


def test_lists_superseded_paths_without_deleting_them(spark, land, out, capsys):
    data_dir = land(day_bars=history("A", [1]))
    for _ in range(2):
        renumber_one_market(spark, data_dir, out)
    cli.main([cli.LIST_SUPERSEDED, "--output-dir", out])
    (path,) = capsys.readouterr().out.split()
    assert path.endswith("load=000000001") and Path(path).exists()
