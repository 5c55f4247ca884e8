"""Test the physical plan properties that determine job scalability."""

import re

import pytest

from riskloom.cli import get_all_jobs
from riskloom.operators.csv_records import parse_records
from riskloom.schemas import KEY, PATIENT_TYPES
from riskloom.sources.csv_files import read_csv_lines
from riskloom.sources.tables import read_table

# Jobs whose main work is evaluated lazily, mapped to the number of JSON documents parsed per row.
LAZY_JOBS = {
    "admin_dashboard_series": 2,
    "align_request_features": 1,
    "csv_schema_report": 0,
    "factor_explanation_text": 2,
    "feature_density_curves": 0,
    "image_confusion_matrices": 0,
    "lookup_predictions": 0,
    "model_metric_comparison": 2,
    "one_vs_rest_auc": 0,
    "one_vs_rest_roc_curves": 0,
    "request_input_summaries": 1,
    "result_pages": 2,
    "risk_explanation_text": 2,
    "statistics_per_user": 2,
}


@pytest.fixture
def plan_of(spark, tiny_tables, capsys):
    def explain(job_name):
        get_all_jobs()[job_name](spark, tiny_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_cross_join_python_udf_or_repeated_json_parsing(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert (
        len(re.findall(r"from_json\(ArrayType\((?!StructType\(\))", plan))
        == LAZY_JOBS[name]
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("f1_threshold_sweep")
    assert "ReadSchema: struct<model_name:string,cardio:int,probability:double>" in plan
    assert re.search(r"PushedFilters:.*In\(cardio.*LessThan\(probability", plan)


@pytest.mark.parametrize("name", ["standardize_features"])
def test_split_assignment_and_scaling_need_no_shuffle_or_join(plan_of, name):
    assert not re.search("Exchange|Join", plan_of(name))


def test_softmax_is_computed_once_per_row(plan_of):
    assert plan_of("one_vs_rest_auc").count("EXP(") == 9


def test_csv_line_numbering_and_header_join_need_no_shuffle(
    spark, as_if_large, tiny_tables, tmp_path, capsys
):
    (tmp_path / "one.csv").write_text("id\n1\n")
    file_lines_df = read_csv_lines(spark, [str(tmp_path)])
    for lines_df in (
        read_table(spark, tiny_tables, "patient_csv_lines"),
        file_lines_df,
    ):
        parse_records(lines_df, PATIENT_TYPES, KEY).explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and not re.search(
            r"SortMergeJoin|\bExchange", plan
        )
