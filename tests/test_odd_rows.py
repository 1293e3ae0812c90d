"""Every report runs on the copy of the tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import inspect
import os

import pytest

from audimart.plans import reports
from tests.conftest import data_dir


def _odd_dir():
    return data_dir("odd")


NAMES = [
    n
    for n, f in inspect.getmembers(reports, inspect.isfunction)
    if f.__module__ == reports.__name__ and not n.startswith("_")
]


@pytest.mark.parametrize("name", sorted(NAMES))
def test_report_runs_on_odd_rows(spark, name):
    df = getattr(reports, name)(spark, _odd_dir())
    df.write.format("noop").mode("overwrite").save()


def test_valid_and_rejected_rows_are_the_input(spark):
    root = _odd_dir()
    total = spark.read.parquet(os.path.join(root, "play_events.parquet")).count()
    valid = reports.scan_play_events(spark, root).count()
    rejected = reports.play_event_rejects(spark, root).count()
    assert valid + rejected == total
