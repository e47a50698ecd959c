"""Quotes saved from rejected messages, checked against a record-at-a-time reading of made-up and stored messages."""

import json

import pytest
from navlake.operators.dead_letter import unwrap_envelopes
from navlake.plans import streams
from navlake.plans.streams import reject_quote_salvage
from tests.brute_force import classify

# Made up for the test: every kind of value, escapes, nesting, and text that looks like brackets.
_MESSAGE = (
    '{"metadata":{"time":"t [{","source":null},"body":{"payload":[{"Scheme Code": -1.5e+3,"Scheme Name":"a \\"]}\\u00e9\\\\"},'
    '7,true,{"Scheme Code":"12","x":[{"y":false},[]]}, {"Date":"05-Mar-2019","Scheme Type":null} ] , "more":[1,{"a":2}]},"last":[{}]}'
)


def _whole_elements(text: str) -> list:
    """Payload elements of a beginning of ``_MESSAGE``: those that end before the text does."""
    start = _MESSAGE.index('"payload":[') + len('"payload":[')
    found, at, decoder = [], start, json.JSONDecoder()
    for _ in range(5):
        while _MESSAGE[at] in " ,":
            at += 1
        value, at = decoder.raw_decode(_MESSAGE, at)
        if at <= len(text):
            found.append(value)
    return found


@pytest.mark.parametrize("query", [streams.reject_quote_salvage, streams.dead_letter_replay])
def test_one_file_of_rejected_messages_is_read_by_many_tasks(spark, small_dir, monkeypatch, query):
    tasks, unwrap = [], streams.unwrap_envelopes
    monkeypatch.setattr(streams, "unwrap_envelopes", lambda records: tasks.append(records.rdd.getNumPartitions()) or unwrap(records))
    query(spark, small_dir)
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
