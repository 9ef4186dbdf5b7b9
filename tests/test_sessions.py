"""The session stream against a plain walk over invented ticks, late and repeated ones included."""

import random
from datetime import datetime, timedelta, timezone

from tessera.schemas import TICK_DDL
from tessera.streaming.sessions import maintain_sessions, read_sessions

START = datetime(2024, 3, 1, 20, tzinfo=timezone.utc)


def _sessions(ticks):
    out = []
    for symbol in sorted({t[1] for t in ticks}):
        runs = []
        for t in sorted({t[:5] for t in ticks if t[1] == symbol and t[3]}, key=lambda t: (t[2], t[0])):
            if not runs or t[2] - runs[-1][-1][2] > timedelta(minutes=30):
                runs.append([])
            runs[-1].append(t)
        for run in runs:
            prices = [t[3] for t in run]
            out.append((symbol, run[0][2], run[-1][2], prices[0], max(prices), min(prices), prices[-1], sum(t[4] or 0 for t in run), len(run)))
    return sorted(out)


def test_stream_equals_a_walk_over_all_ticks(spark, scratch):
    rng = random.Random(8)
    ticks, minute = [], 0.0
    for i in range(900):
        minute += rng.choice([0, 0.01, 1, 1, 2, 5, 5, 8, 8, 30, 30.0001, 45])
        ticks.append((i, rng.choice("AB"), START + timedelta(minutes=minute), rng.choice([1.5, 2.0, 7.25, 0.0, None]), rng.choice([None, 10]), START))
    rng.shuffle(ticks)  # most ticks come late
    ticks += ticks[:40]
    for turn in range(3):  # each turn is a restart from the checkpoint
        spark.createDataFrame(ticks[turn::3], TICK_DDL).write.parquet(f"{scratch}/landing/part={turn}")
        maintain_sessions(spark, f"{scratch}/landing/part=*", f"{scratch}/store", f"{scratch}/sessions", f"{scratch}/checkpoint")
    found = [tuple(v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v for v in r)
             for r in read_sessions(spark.read.parquet(f"{scratch}/sessions")).collect()]
    assert sorted(found) == _sessions(ticks)
    assert any(a.date() != b.date() for _, a, b, *_ in found)  # some go on over midnight
