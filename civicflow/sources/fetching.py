"""Fetching one good unemployment answer per state code.

The requests are sent from the executors.  Each is noted in a shared folder
before it is sent, and each good answer is saved there at once.  A task that
Spark starts again, or a job that is run again with the same folder, goes on
from those notes: it never asks again for a code that has its answer, and never
sends more requests for a code than allowed.  A code that fails doesn't fail
its task, so the others are asked once whatever happens to it.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from http.client import HTTPException
from threading import Thread
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.sources.store import open_store, save_whole

OUTCOME_SCHEMA = "state_id string, requests int, timeouts int, succeeded boolean, fetched_at timestamp, body string"

# Sends the given request (a row as a dict) for the nth time, within the given
# seconds, and returns the status and the text of the answer.
Sender = Callable[[dict, int, float], tuple[int, str]]


class FetchError(RuntimeError):
    """Some state codes never got a good answer."""


def http_sender(url: str, token_variable: str) -> Sender:
    """Asks a web service.  ``{state}`` in ``url`` stands for the state code.
    The access token is read on the executor, from the named environment
    variable, when a request is sent, so it is in no plan and no log."""

    def send(request: dict, number: int, seconds: float) -> tuple[int, str]:
        address = url.format(state=quote(request["state_code"], safe=""))
        asked = Request(address, headers={"Authorization": f"Bearer {os.environ[token_variable]}"})
        try:
            with urlopen(asked, timeout=seconds) as answer:
                return answer.status, answer.read().decode()
        except HTTPError as error:
            return error.code, error.reason

    return send


def is_good(status: int, body: str) -> bool:
    """Whether an answer has status 200 and is a JSON object with an array
    ``CountyList``, which may be empty."""
    try:
        parsed = json.loads(body) if status == 200 else None
    except ValueError:
        return False
    return isinstance(parsed, dict) and isinstance(parsed.get("CountyList"), list)


def ask(send: Sender, request: dict, number: int, seconds: float) -> tuple[int, str] | None:
    """The answer to one request; None if there is none in time.  An answer
    that comes later is ignored, also from a sender that doesn't stop by itself."""
    outcome: list = []

    def run() -> None:
        try:
            outcome.append(send(request, number, seconds))
        except Exception as error:
            outcome.append(error)

    thread = Thread(target=run, daemon=True)
    thread.start()
    thread.join(seconds)
    if not outcome or isinstance(outcome[0], TimeoutError):
        return None
    if isinstance(outcome[0], (OSError, HTTPException)):
        return 0, ""
    if isinstance(outcome[0], Exception):
        raise outcome[0]
    return outcome[0]


def fetch_one(send: Sender, request: dict, folder: str, most: int, seconds: float, pause: float) -> tuple:
    """Asks for one state code until an answer is good or ``most`` requests
    have been sent, those of earlier attempts included."""
    code = request["state_code"]
    store, notes = open_store(f"{folder}/{quote(code, safe='')}")
    store.create_dir(notes, recursive=True)
    names = {info.base_name for info in store.get_file_info(fs.FileSelector(notes))}
    sent = sum(name.startswith("sent-") for name in names)
    late = sum(name.startswith("late-") for name in names)
    while "good" not in names and sent < most:
        if sent:
            time.sleep(pause * sent)
        sent += 1
        save_whole(store, f"{notes}/sent-{sent}", b"")
        answer = ask(send, request, sent, seconds)
        if answer is None:
            late += 1
            save_whole(store, f"{notes}/late-{sent}", b"")
        elif is_good(*answer):
            saved = {"fetched_at": datetime.now(timezone.utc).isoformat(), "body": answer[1]}
            save_whole(store, f"{notes}/good", json.dumps(saved).encode())
            names.add("good")
    if "good" not in names:
        return code, sent, late, False, None, None
    with store.open_input_stream(f"{notes}/good") as file:
        saved = json.loads(file.read())
    return code, sent, late, True, pd.Timestamp(saved["fetched_at"]), saved["body"]


def fetch_unemployment(
    requests: DataFrame,
    send: Sender,
    folder: str,
    strict: bool = False,
    most_requests: int = 4,
    timeout_seconds: float = 30.0,
    pause_seconds: float = 1.0,
    tasks: int = 8,
) -> DataFrame:
    """One row per row of ``requests``, which has a distinct ``state_code`` and
    any other columns that ``send`` needs: the code as ``state_id``, the number
    of ``requests`` sent and of ``timeouts`` among them, whether it
    ``succeeded``, and the good answer's time and ``body``.

    ``folder`` is a shared folder for this fetch alone; the next week's takes
    another.  ``tasks`` bounds the requests sent at a time.  A strict fetch ends
    in a :class:`FetchError` that names the failed codes, after all good answers
    have been saved.
    """
    spark, folder = requests.sparkSession, folder.rstrip("/")
    names = [x.split()[0] for x in OUTCOME_SCHEMA.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                outcome = fetch_one(send, request, f"{folder}/answers", most_requests, timeout_seconds, pause_seconds)
                yield pd.DataFrame([outcome], columns=names).astype({"fetched_at": "datetime64[us, UTC]"})

    written = f"{folder}/outcomes-{uuid.uuid4().hex[:12]}"
    requests.repartition(tasks, "state_code").mapInPandas(run, OUTCOME_SCHEMA).write.parquet(written)
    outcomes = spark.read.parquet(written)
    if strict:
        failed = [r["state_id"] for r in outcomes.filter("not succeeded").select("state_id").orderBy("state_id").collect()]
        if failed:
            raise FetchError("no good answer for state codes: " + ", ".join(failed))
    return outcomes


def as_responses(outcomes: DataFrame) -> DataFrame:
    """The good answers of a fetch in the layout of landed responses."""
    return outcomes.filter("succeeded").select(
        F.xxhash64("state_id", "fetched_at").alias("response_id"),
        F.col("state_id").alias("state_code"),
        "fetched_at",
        F.lit(200).alias("status"),
        "body",
    )
