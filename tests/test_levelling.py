"""History, forecast, levelling and reassignment on small invented plans, against plain recomputation."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from workplan.operators import history as H

LINES = "file_id long, row_idx int, member_pos int, employee string, project_code string, start_date date, end_date date, daily_hours double"
MONDAY = dt.date(2025, 3, 3)


def weekdays(first, last):
    return [d for k in range((last - first).days + 1) if (d := first + dt.timedelta(k)).weekday() < 5]


def made_up_lines(seed, people, projects, count):
    rng, rows = random.Random(seed), []
    while len(rows) < count:
        first = MONDAY + dt.timedelta(rng.randrange(12))
        last = first + dt.timedelta(rng.randrange(9))
        if weekdays(first, last):
            person = "hot" if rng.random() < 0.3 else f"p{rng.randrange(people)}"
            rows.append((rng.randrange(5), len(rows), 0, person, rng.choice([None, *projects]), first, last, rng.choice([0.01, 2.5, 3.33, 6.0, 20.0])))
    return rows


def least_left_out(windows, limit):
    """Largest excess of work over room, summed over separate ranges of days: a bound that no plan can beat."""
    days = range(min(w[0] for w in windows), max(w[1] for w in windows) + 1)
    best = {days[0] - 1: 0}
    for end in days:
        best[end] = max([best[end - 1]] + [
            best[start - 1] + sum(h for a, b, h in windows if start <= a and b <= end) - limit * (end - start + 1) for start in range(days[0], end + 1)])
    return best[days[-1]]


def check_proposal(rows, proposal):
    load, own, team = defaultdict(Decimal), defaultdict(Decimal), defaultdict(set)
    for *_, person, project, first, last, hours in rows:
        for d in weekdays(first, last):
            load[person, d] += Decimal(str(hours))
            own[person, project, d] += Decimal(str(hours))
        if project is not None:
            team[project].add(person)
    after, given = load.copy(), defaultdict(Decimal)
    assert len({r[:4] for r in proposal}) == len(proposal)
    for day, project, giver, taker, hours in proposal:
        assert hours > 0 and load[giver, day] > 8 > load[taker, day] and {giver, taker} <= team[project]
        after[giver, day] -= hours
        after[taker, day] += hours
        given[giver, project, day] += hours
    assert all(after[g, d] >= 8 and h <= own[g, p, d] for (g, p, d), h in given.items())
    assert all(after[taker, day] <= 8 for day, _, _, taker, _ in proposal)
    for (person, project, day), hours in list(own.items()):
        if project is not None and load[person, day] > 8 and after[person, day] > 8 and given[person, project, day] < hours:
            assert all(load[p, day] >= 8 or after[p, day] == 8 for p in team[project])


UPLOADS = "file_id long, path string, uploaded_at timestamp_ntz"


def test_history_skips_uploads_that_change_nothing(spark):
    t = [dt.datetime(2025, 2, 1) + dt.timedelta(days=k) for k in range(5)]
    uploads = spark.createDataFrame([(1, "a", t[0]), (2, "a", t[1]), (3, "a", t[2]), (4, "a", t[3]), (5, "b", t[4]), (6, "b", t[4])], UPLOADS)
    day = [(1, 8.0), (2, 8.0), (4, 0.0), (5, 99.0), (6, 1.5)]  # upload 3 drops the task, 5 is replaced at once
    lines = spark.createDataFrame([(f, 9, 0, "An", "P", MONDAY, MONDAY, h) for f, h in day], LINES)
    got = sorted(tuple(r)[2:] for r in H.load_history(lines, H.upload_periods(uploads)).collect())
    assert got == [(t[0], t[2], Decimal("8.00")), (t[3], t[4], Decimal("0.00")), (t[4], None, Decimal("1.50"))]


def test_history_holds_no_totals_in_memory_before_the_exchange(spark):
    uploads = spark.createDataFrame([(1, "a", dt.datetime(2025, 2, 1))], UPLOADS)
    lines = spark.createDataFrame([(1, 9, 0, "An", "P", MONDAY, MONDAY, 8.0)], LINES)
    plan = H.load_history(lines, H.upload_periods(uploads))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Aggregate" not in plan


def test_forecast_scales_by_earlier_growth(spark):
    week = dt.timedelta(days=7)
    at = [dt.datetime(2025, 2, 20), dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 10)]
    uploads = spark.createDataFrame([(1, "a", at[0]), (2, "b", at[1]), (3, "c", at[2])], UPLOADS)
    spans = [(1, MONDAY, MONDAY + week), (2, MONDAY, MONDAY), (3, MONDAY + 2 * week, MONDAY + 2 * week), (1, MONDAY + 2 * week, MONDAY + 2 * week)]
    lines = spark.createDataFrame([(f, k, 0, "An", "P", a, b, 2.0) for k, (f, a, b) in enumerate(spans)], LINES)
    args = H.weekly_hours(lines), H.upload_periods(uploads)
    got = sorted(tuple(r)[1:] for r in H.forecast_weeks(*args, MONDAY + week).collect())
    # The week before had 12 hours in the end, 10 of them known at its start and a week ahead.
    assert got == [(0, Decimal("2.00"), 1.2, 2.4), (1, Decimal("2.00"), 1.2, 2.4)]
    assert H.forecast_weeks(*args, None).count() == 0
    with pytest.raises(ValueError):
        H.forecast_weeks(*args, MONDAY + dt.timedelta(1))
