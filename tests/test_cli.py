"""Tests for parsing command-line options into job arguments."""

from datetime import timedelta

import pytest

from footfall import cli
from footfall.sources.tables import TOPIC_MESSAGES
from tests.support import collect_sorted_rows, write_text_files, read_output_rows


def run(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_duration_parsing():
    expected = [timedelta(milliseconds=250), timedelta(minutes=10), timedelta(hours=-5)]
    assert [cli.duration(text) for text in ("250ms", "10m", "-5h")] == expected
    for text in ("10", "m", "1.5h", "3 weeks"):
        with pytest.raises(ValueError, match="units"):
            cli.duration(text)


@pytest.mark.parametrize("job", cli.COMMANDS)
def test_help_shows_job_docstring_summary(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_runs_batch_job_with_options(spark, tmp_path):
    location = write_text_files(
        tmp_path, {"a.txt": ["1,7,1,pv,5", "2,7,1,pv,6", "2,8,1,pv,6"]}
    )
    run(
        spark,
        "rank-items",
        location,
        tmp_path,
        "--windows-size",
        "2m",
        "--windows-slide",
        "1m",
        "--top",
        1,
    )
    assert read_output_rows(spark, tmp_path / "hot_items") == [
        (60, 1, 7, 2),
        (120, 1, 7, 2),
    ]


def test_export_store_writes_one_row_per_key(spark, tmp_path):
    for files in ({"a.txt": ["1,7,1,pv,5"]}, {"b.txt": ["2,7,1,pv,6"]}):
        run(spark, "count-visitors", write_text_files(tmp_path, files), tmp_path)
    run(spark, "export-store", tmp_path / "visitors", "--output", tmp_path / "exported")
    assert read_output_rows(spark, tmp_path / "exported/visitors") == [(3600, 2)]


def test_runs_streaming_job_with_options(spark, few_partitions, odd_dir, tmp_path):
    options = "--topics", "heartbeat,lookup_web", "--pace-until", "caught_up"
    archive_df = run(
        spark, "stream-archive", TOPIC_MESSAGES.path(odd_dir), tmp_path, *options
    )
    assert collect_sorted_rows(archive_df.select("topic").distinct()) == [
        ("heartbeat",),
        ("lookup_web",),
    ]
    assert (tmp_path / "archive/topic=heartbeat").is_dir()


def test_query_prints_or_writes_results(spark, odd_dir, tmp_path, capsys):
    run(spark, "query", "click_blacklist", odd_dir)
    assert "click over10" in capsys.readouterr().out
    run(spark, "query", "click_blacklist", odd_dir, "--output", tmp_path)
    assert read_output_rows(spark, tmp_path / "click_blacklist")
    with pytest.raises(SystemExit, match="choose from: active_score_lookup"):
        run(spark, "query", "nothing", odd_dir)
