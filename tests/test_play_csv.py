"""CSV files of plays: every record is either imported or kept as it was."""

from __future__ import annotations

import pytest

from audimart.plans import jobs
from audimart.sources.play_csv import HEADER, WrongHeader

# Made-up records with the faults that such files have.
GOOD = ['1,2026-03-02,NA,1.00,7', '1,2026-03-02,"a,""b""\n c "," 1.5 ",8', "1,2026-03-02,NA,1.00,7"]
BAD = {
    ",2026-03-02,US,1.00,7": "no_episode", "1,2026-03-02,,1.00,7": "no_country", "1,2026-03-02,US,n/a,7": "bad_hours", "x,2026-03-02,US,1.00,7": "unreadable",
    "1,2026/03/02,US,1.00,7": "unreadable", "1,2026-03-02,US": "fields", "1,2026-03-02,US,1.00,7,more": "fields", "1,2026-03-02,US,1.00,7,8,9": "fields", "1,2026-03-02,US,1.00,7,": "fields",
}


def _write(folder, hour: int, records, header: str = HEADER) -> None:
    place = folder / "dt=2026-03-02" / f"hour={hour}"
    place.mkdir(parents=True, exist_ok=True)
    (place / "plays.csv").write_text("\n".join([header, *records]) + "\n")


def test_rows_and_quarantine_are_all_records(spark, tmp_path):
    _write(tmp_path / "in", 3, [*GOOD, *BAD])
    _write(tmp_path / "in", 4, ["9,2026-03-01,DE,2.00,5"])
    out = str(tmp_path / "out")
    got = jobs.import_csv_hours_job(spark, str(tmp_path / "in"), out).where("hour = 3").collect()
    assert sorted((r.country, str(r.view_hours), r.viewer_id) for r in got) == [("NA", "1.00", 7), ("NA", "1.00", 7), ('a,"b"\n c ', "1.50", 8)]
    assert {r.raw: r.reason for r in spark.read.parquet(f"{out}/quarantine/play_csv").collect()} == BAD
    # The hourly jobs read what was imported; importing an hour again replaces that hour alone.
    assert jobs.hourly_view_stats_job(spark, out, f"{out}/stats", day="2026-03-02", hour=3).count() == 2
    _write(tmp_path / "again", 3, BAD)
    jobs.import_csv_hours_job(spark, str(tmp_path / "again"), out)
    assert [r.hour for r in spark.read.parquet(f"{out}/play_events.parquet").collect()] == [4]


def test_other_headers_are_refused(spark, tmp_path):
    _write(tmp_path, 1, GOOD)
    _write(tmp_path, 2, GOOD, "view_date,episode_id,country,view_hours,viewer_id")
    with pytest.raises(WrongHeader, match="hour=2"):
        jobs.import_csv_hours_job(spark, str(tmp_path), str(tmp_path / "out"))
