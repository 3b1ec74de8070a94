import pytest

from wardlens import cli


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--train-share" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_result(spark, small_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    options = [
        "--input-dir",
        small_dir,
        "--lag-lists",
        "2",
        "0,3",
        "--result-dir",
        result_dir,
    ]
    cli.main(["lagged_death_labels", *options])
    assert {row.lags for row in spark.read.parquet(result_dir).collect()} == {
        "2",
        "0,3",
    }
