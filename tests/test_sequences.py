"""Day-split team sequences against plain per-team loops."""

from __future__ import annotations

import datetime as dt
import random

from touchline.operators import league
from touchline.operators.sequences import with_previous


def invented_results(seed=5, n=400):
    """Invented results: a busy team 1 playing several times a day, a few undated matches."""
    rnd = random.Random(seed)
    rows = []
    for fid in range(n):
        team = 1 if rnd.random() < 0.5 else rnd.randint(2, 6)
        day = None if rnd.random() < 0.03 else dt.date(2025, 8, 1) + dt.timedelta(days=rnd.randint(0, 20))
        rows.append((fid * 3 + rnd.randint(0, 2), team, day, rnd.choice("WWDL")))
    return rows


def ordered(rows):
    by_team = {}
    for fid, team, day, result in rows:
        by_team.setdefault(team, []).append(((day is not None, day or dt.date.min), fid, result))
    return {t: [r for _, _, r in sorted(v)] for t, v in by_team.items()}


def longest(seq, ok):
    best = cur = 0
    for r in seq:
        cur = cur + 1 if r in ok else 0
        best = max(best, cur)
    return best


def test_streaks_equal_loop(spark):
    rows = invented_results()
    df = spark.createDataFrame(rows, "fixture_id bigint, team_id bigint, fixture_date date, match_result string")
    got = {r.team_id: tuple(r)[1:] for r in league.longest_streaks(df).collect()}
    for team, seq in ordered(rows).items():
        tail = 0
        for r in reversed(seq):
            if r != seq[-1]:
                break
            tail += 1
        assert got[team] == (len(seq), longest(seq, "W"), longest(seq, "WD"), seq[-1], tail), team


def test_previous_rows_equal_loop(spark):
    rows = invented_results(seed=9)
    df = spark.createDataFrame(rows, "fixture_id bigint, team_id bigint, fixture_date date, match_result string")
    got = {
        r.fixture_id: [p.match_result for p in r._previous]
        for r in with_previous(df, "team_id", "fixture_date", "fixture_id", ["match_result"], 3).collect()
    }
    by_team = {}
    for fid, team, day, result in rows:
        by_team.setdefault(team, []).append(((day is not None, day or dt.date.min), fid, result))
    for seq in by_team.values():
        seq.sort()
        for i, (_, fid, _) in enumerate(seq):
            assert got[fid] == [r for _, _, r in seq[max(0, i - 3):i]]
