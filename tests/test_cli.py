import pytest

from riskloom import cli


@pytest.mark.parametrize("job", ["", *cli.get_all_jobs()])
def test_help_is_available(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*job.split(), "--help"])
    assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_job_runs_and_writes_result(spark, tiny_tables, tmp_path):
    options = [
        "--tables-dir",
        tiny_tables,
        "--fraction",
        "1",
        "--result",
        f"{tmp_path}/all",
    ]
    cli.main(["sample_patients", *options])
    patients_df = spark.read.parquet(f"{tiny_tables}/patients.parquet")
    assert spark.read.parquet(f"{tmp_path}/all").count() == patients_df.count()
