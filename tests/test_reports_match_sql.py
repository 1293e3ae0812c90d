"""Every report and job with reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import pytest

from audimart.plans import jobs, reports
from audimart.plans.reference_sql import JOBS, REPORTS, reference_sql
from tests.compare import assert_same
from tests.conftest import data_dir

JOB_FUNCTIONS = {
    "hourly_view_stats_job": jobs.hourly_view_stats_query,
    "hourly_user_show_job": jobs.hourly_user_show_query,
    "weekly_audience_job": jobs.weekly_audience_query,
    "period_mart": jobs.period_mart_query,
    "mart_jdbc_roundtrip": jobs.mart_jdbc_query,
    "all_days_dimension_job": jobs.all_days_dimension_query,
    "daily_dimension_job": jobs.daily_dimension_query,
    "load_dimensions_job": jobs.load_dimensions_query,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same(getattr(reports, name)(spark, root), root, reference_sql(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name):
    root = data_dir("sf0.001")
    assert_same(JOB_FUNCTIONS[name](spark, root), root, reference_sql(name))
