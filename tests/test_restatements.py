"""Restated valuations against a plain search of made-up quotes for every evening."""

import datetime as dt
import random

from navlake.operators.restatements import restated_valuations

_SCHEMA = "Scheme_Code int, Date date, nav double, timestamp timestamp, partition int, offset long, pos int"


def test_every_evening(spark):
    draw, first = random.Random(8), dt.date(2024, 4, 1)
    rows = []
    for offset in range(500):
        date = first + dt.timedelta(days=draw.choice([-400, -2, -1, *range(0, 40, 2)]))
        arrival = dt.datetime.combine(date, dt.time(), dt.timezone.utc) + dt.timedelta(hours=draw.choice([-30, 0, 10, 23, 24, 24, 50, 300]))
        rows.append((draw.randrange(12), date, float(draw.randrange(1, 4)), arrival, draw.randrange(2), offset, draw.randrange(3)))
    rows.append((12, first, 5.0, dt.datetime(2024, 4, 9, tzinfo=dt.timezone.utc), 0, 500, 0))  # unknown for a week
    want = set()
    for evening in {r[1] for r in rows if r[1] >= first}:
        end = dt.datetime.combine(evening + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        for code in range(13):
            quotes = sorted((r[1], *r[3:], r[2]) for r in rows if r[0] == code and r[1] <= evening)
            known = [q for q in quotes if q[1] < end]
            now, then = ((q[-1][0], q[-1][-1]) if q else (None, None) for q in (quotes, known))
            if now != then:
                want.add((evening, code, *then, *now))
    got = [tuple(r) for r in restated_valuations(spark.createDataFrame(rows, _SCHEMA), first).collect()]
    assert len(got) == len(want) and set(got) == want and any(r[2] is None for r in want)
