import pytest

from shoptrail import cli
from shoptrail.jobs import discover_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_every_job_with_its_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs()) and all(
        line.endswith(".") for line in lines
    )


def test_run_applies_options_and_writes_output(spark, small_dir, tmp_path):
    cli.main(
        [
            "run",
            "viewed_not_purchased",
            "--data",
            small_dir,
            "--option",
            "limit=4",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_options_stay_strings_only_for_string_parameters():
    jobs = discover_jobs()
    assert cli.parse_job_options(jobs["sessions_to_order_events"], ["run_id=7"]) == {
        "run_id": "7"
    }
    assert cli.parse_job_options(
        jobs["scan_wildcard_shards"], ['patterns=["a=*"]']
    ) == {"patterns": ["a=*"]}
    assert cli.parse_job_options(
        jobs["audit_bytes_read"], ['order_reads={"a": "b"}']
    ) == {"order_reads": {"a": "b"}}
    assert cli.parse_job_options(
        jobs["flatten_sessions"], ["pattern=1", "hit_types=[]"]
    ) == {"pattern": "1", "hit_types": []}


@pytest.mark.parametrize(
    "arguments",
    ["absent", "build_orders --option colour=red", "personal_offers --option limit"],
)
def test_unknown_job_or_invalid_option_exits_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["run", *arguments.split(), "--data", "unused"])
    assert exc_info.value.code == 2
