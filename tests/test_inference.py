"""Model calls and their journal, with stand-in models made up for the tests."""

import os
import uuid

import pandas as pd
import pytest

from presswatch.operators import inference


def counting_client(folder, stops_at=None):
    """A model that leaves a file for every call, and dies at one of them."""
    def factory():
        def client(request, request_id):
            if request == stops_at:
                raise KeyboardInterrupt
            with open(f"{folder}/{uuid.uuid4().hex}", "w") as f:
                f.write(request_id)
            if request == "bad":
                raise ValueError("refused")
            return f"answer to {request}"

        return client

    return factory


def frames(requests):
    yield pd.DataFrame({"id_paragraph": range(len(requests)), "request": requests, "request_id": [f"id {r}" for r in requests], "known": None})


def test_a_task_tried_again_repeats_no_call(scratch):
    calls, requests = f"{scratch}/calls", [f"r{i}" for i in range(10)] + ["r1"]
    os.mkdir(calls)
    with pytest.raises(KeyboardInterrupt):
        list(inference._caller(counting_client(calls, "r7"), "id_paragraph", f"{scratch}/journal", 3)(frames(requests)))
    assert len(os.listdir(calls)) == 7
    (answers,) = inference._caller(counting_client(calls), "id_paragraph", f"{scratch}/journal", 3)(frames(requests))
    assert len(os.listdir(calls)) == 10 and list(answers["response"]) == [f"answer to {r}" for r in requests]


def test_a_job_started_again_sends_failed_and_new_requests_only(spark, scratch):
    calls, journal = f"{scratch}/calls", f"{scratch}/journal"
    os.mkdir(calls)
    rows = spark.createDataFrame([(i, r, f"id {r}") for i, r in enumerate(["a", "b", "bad", "c"])], "id_paragraph long, request string, request_id string")
    first = {r.id_paragraph: (r.response, r.error) for r in inference.classify_paragraphs(rows.where("request <> 'c'"), counting_client(calls), journal, workers=2).collect()}
    assert first == {0: ("answer to a", None), 1: ("answer to b", None), 2: (None, "ValueError: refused")} and len(os.listdir(calls)) == 3
    again = inference.classify_paragraphs(rows, counting_client(calls), journal).collect()
    assert len(again) == 4 and len(os.listdir(calls)) == 5
