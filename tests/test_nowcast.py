"""Expected weekly incidents against a plain reading of the same rule."""

from __future__ import annotations

import datetime as dt
import os
from math import prod

import pytest

from civicflow import jobs


def monday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def plain_nowcast(rows) -> dict:
    first = {}
    for r in rows:
        if r["id"] not in first or r["loaded_at"] < first[r["id"]]["loaded_at"]:
            first[r["id"]] = r
    newest = monday(max(r["loaded_at"] for r in rows).date())
    reports = []
    for r in first.values():
        try:
            day = dt.datetime.strptime(r["date"] or "", "%Y-%m-%d").date()
        except ValueError:
            continue
        if len(r["date"]) == 10 and day <= r["loaded_at"].date():
            week = monday(day)
            reports.append((week, (monday(r["loaded_at"].date()) - week).days // 7))
    factor = {}
    for d in range(1, max(x for _, x in reports) + 1):
        old = [x for week, x in reports if (newest - week).days // 7 >= d]
        before = sum(x < d for x in old)
        factor[d] = sum(x <= d for x in old) / before if before else 1
    out = {}
    for week in {w for w, _ in reports}:
        n = sum(w == week for w, _ in reports)
        out[week] = (n, n * prod(f for d, f in factor.items() if d > (newest - week).days // 7))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nowcast_equals_plain_reading(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    expected = plain_nowcast(spark.read.parquet(f"{base}/shootings.parquet").select("id", "date", "loaded_at").collect())
    got = {r["week_start"]: (r["reported"], r["expected"]) for r in jobs.incident_nowcast(spark, base).collect()}
    assert got.keys() == expected.keys()
    for week, (reported, estimate) in got.items():
        assert reported == expected[week][0]
        assert estimate == pytest.approx(expected[week][1]) and estimate >= reported
