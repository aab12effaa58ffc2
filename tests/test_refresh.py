"""The chain from the unemployment service and source files to production."""

from __future__ import annotations

import io
import json
import os
import time

import pytest
from civicflow.sources import fetching
from civicflow.sources.files import EXACT_CSV, csv_scan_exact
from civicflow.sources.unemployment import stage_unemployment
from civicflow.tables import AGENCY_STAGE_SCHEMA
from tests import builders as b
from tests.compare import assert_same_rows

# Made-up service: an answer per request of each code, with its delay.
ANSWERS = {
    "AA": [(0, 200, '{"CountyList": []}'), (0, 200, '{"CountyList": [1]}')],
    "BB": [(0, 503, "busy"), (9, 200, '{"CountyList": []}'), (0, 200, "<html>"), (0, 200, '{"CountyList": [2]}')],
    "CC": [(0, 200, '{"countyList": []}'), (0, 200, "[1"), (0, 200, '{"CountyList": {}}'), (0, 429, '{"CountyList": []}')],
    "D/": [],
}


def answer(request, number, seconds):
    with open(f"{request['log']}/{request['state_code'].strip('/')}-{number}", "x"):
        pass
    replies = ANSWERS[request["state_code"]]
    if number > len(replies):
        raise ConnectionError("made-up failure")
    delay, status, body = replies[number - 1]
    time.sleep(min(delay, 1))
    return status, body


def asked(spark, log):
    return spark.createDataFrame([(code, log) for code in ANSWERS], "state_code string, log string")


def test_each_code_is_asked_until_an_answer_is_good(spark, scratch):
    options = {"timeout_seconds": 0.5, "pause_seconds": 0.0}
    log = os.path.join(scratch, "log")
    os.makedirs(log)
    got = {r["state_id"]: r for r in fetching.fetch_unemployment(asked(spark, log), answer, f"{scratch}/week", **options).collect()}
    assert {k: (r["requests"], r["timeouts"], r["succeeded"], r["body"]) for k, r in got.items()} == {
        "AA": (1, 0, True, '{"CountyList": []}'),
        "BB": (4, 1, True, '{"CountyList": [2]}'),
        "CC": (4, 0, False, None),
        "D/": (4, 0, False, None),
    }
    # A second run asks nobody again: the log's files would exist already.
    with pytest.raises(fetching.FetchError, match="codes: CC, D/$"):
        fetching.fetch_unemployment(asked(spark, log), answer, f"{scratch}/week", strict=True, **options)


def test_a_task_that_is_started_again_goes_on_from_its_notes(spark, scratch):
    sent = []

    def stops(request, number, seconds):
        sent.append((request["state_code"], number))
        if len(sent) == 2:
            raise MemoryError("made-up loss of the executor")
        return (200, '{"CountyList": []}') if number == 3 else (500, "")

    with pytest.raises(MemoryError):
        fetching.fetch_one(stops, {"state_code": "AA"}, scratch, 4, 1, 0)
    assert fetching.fetch_one(stops, {"state_code": "AA"}, scratch, 4, 1, 0)[:4] == ("AA", 3, 0, True)
    assert fetching.fetch_one(stops, {"state_code": "AA"}, scratch, 4, 1, 0)[:4] == ("AA", 3, 0, True)
    assert sent == [("AA", 1), ("AA", 2), ("AA", 3)]


def test_token_is_read_when_a_request_is_sent(monkeypatch):
    seen = []

    def opened(request, timeout):
        seen.append((request.full_url, request.headers, timeout))
        body = io.BytesIO(b"{}")
        body.status = 200
        return body

    send = fetching.http_sender("https://service.invalid/{state}/county", "MADE_UP_TOKEN")
    monkeypatch.setattr(fetching, "urlopen", opened)
    monkeypatch.setenv("MADE_UP_TOKEN", "not a real token")
    assert send({"state_code": "A/"}, 1, 2.0) == (200, "{}")
    assert seen == [("https://service.invalid/A%2F/county", {"Authorization": "Bearer not a real token"}, 2.0)]


def test_csv_keeps_values_and_unreadable_fields_are_null(spark, scratch):
    names = [None, "", " ", ' a "b", c\\', "two\nlines", "\r\n", "\\N", "#x", "''"]
    rows = b.agencies(spark, [{"id": i, "name": n, "total_shootings": i} for i, n in enumerate(names)])
    rows.write.options(**EXACT_CSV).csv(f"{scratch}/exact")
    assert_same_rows(csv_scan_exact(spark, f"{scratch}/exact", AGENCY_STAGE_SCHEMA).toPandas(), rows.toPandas())
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part.csv", "w") as file:
        file.write("id,name,type,state,oricodes,total_shootings\n1,a,b,AA,,12x\nx,c,,,,3\n5,short\n")
    got = [tuple(r) for r in csv_scan_exact(spark, f"{scratch}/bad", AGENCY_STAGE_SCHEMA).collect()]
    assert got == [(1, "a", "b", "AA", None, None), (None, "c", None, None, None, 3), (5, "short", None, None, None, None)]
