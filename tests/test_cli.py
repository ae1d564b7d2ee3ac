"""Tests for the CLI and the session helpers."""

from types import SimpleNamespace

import pytest

from orderloom import cli
from orderloom.session import scoped_settings
from orderloom.workspace import new_scratch_path, get_checkpoint_dir
from tests.support import assert_rows_equal, write_tables, write_text


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name.replace("_", "-") in help_text for name in cli.discover_jobs())


def test_prints_job_result(tmp_path, capsys):
    cli.main(
        ["token-count", "--path", write_text(tmp_path / "notes.txt", "one two three")]
    )
    assert "|3 " in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", {"order_lines": [{"total_price": 100.0}]}
    )
    target = str(tmp_path / "out")
    cli.main(
        [
            "pricing-what-if",
            "--data-dir",
            data_dir,
            "--scenarios",
            "rising:0.25",
            "--save",
            target,
        ]
    )
    assert_rows_equal(spark.read.parquet(target), [("rising", 250, 120.0, 5.0, 1)])


def test_scoped_settings_are_restored_after_exception(spark):
    settings = {"spark.sql.shuffle.partitions": 3, "spark.orderloom.unused": 1}
    with pytest.raises(KeyError), scoped_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def mock_cluster_session(settings):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_is_under_shared_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "totals").startswith(
        "hdfs:///shared/orderloom/totals-"
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session({}))
