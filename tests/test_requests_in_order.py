"""The request jobs match a reference implementation that applies requests sequentially."""

import pytest

from tallyhouse import jobs
from tallyhouse.plans.skew import TASK_ROWS_SETTING
from tallyhouse.queries import AS_OF
from tests.one_by_one import ReferenceState
from tests.support import assert_same_rows, read_tables, write_tables

JOBS = {
    "build": (jobs.build_infrastructure, ["build"], {}),
    "barter": (jobs.settle_barters, ["barter"], {"as_of": AS_OF}),
    "award": (jobs.award_achievements, ["award"], {"as_of": AS_OF}),
    "all": (jobs.process_request_log, ["build", "barter", "award"], {"as_of": AS_OF}),
}


def assert_job_matches_reference(spark, input_dir, output_dir, job_name):
    job, request_kinds, job_kwargs = JOBS[job_name]
    reference = ReferenceState(read_tables(input_dir))
    expected = reference.apply(*request_kinds)
    published = job(spark, input_dir, input_dir, str(output_dir), **job_kwargs)

    def align_to_schema(table, rows):
        return [
            {name: row.get(name) for name in published[table].columns} for row in rows
        ]

    rejected = [row for row in expected if "reject_code" in row]
    assert 0 < len(rejected) < len(expected)
    assert_same_rows(published["outcomes"], align_to_schema("outcomes", expected))
    assert_same_rows(
        published["rejected_requests"], align_to_schema("rejected_requests", rejected)
    )
    assert_same_rows(published["stock"], reference.stock_rows())


@pytest.mark.parametrize("job_name", JOBS)
def test_matches_reference_on_sample_tables(spark, sample, tmp_path, job_name):
    assert_job_matches_reference(spark, sample, tmp_path, job_name)


@pytest.mark.parametrize("job_name", JOBS)
def test_matches_reference_on_dirty_tables(spark, rough, tmp_path, job_name):
    assert_job_matches_reference(spark, rough, tmp_path, job_name)


@pytest.mark.parametrize("job_name, task_rows", [("award", 8), ("all", 150)])
def test_matches_reference_when_scope_exceeds_task_limit(
    spark, settings, rough, tmp_path, job_name, task_rows
):
    settings(TASK_ROWS_SETTING, task_rows)
    assert_job_matches_reference(spark, rough, tmp_path, job_name)


def test_overlapping_incremental_loads_match_full_load(spark, rough, tmp_path):
    requests = read_tables(rough)["requests"]
    first_batch_dir = write_tables(
        tmp_path / "early", requests=[r for r in requests if r["seq"] < 1200]
    )
    second_batch_dir = write_tables(
        tmp_path / "late", requests=[r for r in requests if r["seq"] > 800]
    )
    full_result = jobs.process_request_log(
        spark, rough, rough, f"{tmp_path}/whole", AS_OF
    )
    jobs.process_request_log(spark, rough, first_batch_dir, f"{tmp_path}/first", AS_OF)
    incremental_result = jobs.process_request_log(
        spark, f"{tmp_path}/first", second_batch_dir, f"{tmp_path}/both", AS_OF
    )
    for name in ("stock", "buildings", "trades", "countries", "request_log"):
        assert_same_rows(incremental_result[name], full_result[name])
