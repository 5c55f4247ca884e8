import pytest

from riskloom.sources.runs import Run, read_all_runs
from riskloom.sources.tables import table_path
from riskloom.streaming import forms, profiles, scoring, statistics, streams_sql
from tests.support import assert_matches_sql, read_rows, write_tables

# Streaming job -> (source table, reference SQL for the final result, number of leading key columns).
STREAMS = {
    scoring.stream_score_requests: ("score_requests", streams_sql.STREAMED_VERDICTS, 1),
    forms.stream_form_validation: ("form_entries", streams_sql.DAILY_FORM_MESSAGES, 3),
    statistics.stream_prediction_statistics: (
        "predictions",
        streams_sql.DISTRIBUTIONS,
        2,
    ),
    profiles.stream_user_profiles: ("predictions", streams_sql.USER_PROFILES, 1),
}


@pytest.fixture
def tables(awkward, tmp_path):
    static_tables = {
        name: read_rows(awkward, name) for name in ("app_users", "served_model")
    }
    return write_tables(tmp_path / "tables", **static_tables)


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}"),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


@pytest.mark.parametrize("job", STREAMS)
def test_stream_is_exactly_once_across_restarts_and_crashes(
    spark, awkward, tables, tmp_path, job
):
    table_name, reference_sql, n_key_columns = STREAMS[job]
    rows = read_rows(awkward, table_name)
    output_dir = tmp_path / "output"
    for batch_index in range(3):
        write_tables(tables, **{table_name: rows[batch_index::3]})
        result_df = job(spark, tables, str(output_dir))
        assert_matches_sql(
            result_df, tables, reference_sql, result_df.columns[:n_key_columns]
        )
        if batch_index == 1:
            delete_last_commit(output_dir)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_starts_with_empty_source_directory(spark, empty, tables, tmp_path, job):
    table_name, reference_sql, n_key_columns = STREAMS[job]
    (tmp_path / "tables" / f"{table_name}.parquet").mkdir()
    result_df = job(spark, tables)
    assert_matches_sql(
        result_df, empty, reference_sql, result_df.columns[:n_key_columns]
    )


def test_partially_written_batch_is_published_once_on_retry(
    spark, awkward, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("made-up storage failure")

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="made-up storage"
    ):
        patched.setattr(Run, "write_json", raise_storage_error)
        forms.stream_form_validation(spark, awkward, str(tmp_path))
    counts_df = forms.stream_form_validation(spark, awkward, str(tmp_path))
    assert_matches_sql(
        counts_df, awkward, streams_sql.DAILY_FORM_MESSAGES, counts_df.columns[:3]
    )

    accepted = read_all_runs(spark, str(tmp_path), "entries/outcome=accepted").collect()
    rejected = read_all_runs(spark, str(tmp_path), "entries/outcome=rejected").collect()
    assert all(row.errors for row in rejected) and not any(
        row.errors for row in accepted
    )
    input_ids = {entry["entry_id"] for entry in read_rows(awkward, "form_entries")}
    assert sorted(row.entry_id for row in accepted + rejected) == sorted(input_ids)


def test_profiles_are_consistent_across_snapshots(spark, awkward, tables, tmp_path):
    rows = read_rows(awkward, "predictions")
    output_dir = str(tmp_path / "output")
    for batch in (rows[:500], rows[500:502], rows[502:598], rows[598:]):
        log_path = table_path(write_tables(tables, predictions=batch), "predictions")
        query = profiles.start_user_profiles(
            spark, log_path, output_dir, batches_per_snapshot=2
        )
        query.awaitTermination()
    assert [path.parent.name for path in tmp_path.glob("output/*/snapshot")] == [
        "run-000003"
    ]
    profiles_df = profiles.read_profiles(spark, output_dir)
    assert_matches_sql(profiles_df, awkward, streams_sql.USER_PROFILES, ["user_id"])
