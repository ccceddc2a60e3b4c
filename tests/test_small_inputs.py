"""SQL-less operators on small hand-built rows, odd rows included."""

import datetime as dt
import unicodedata

from workplan.operators import teams as TM
from workplan.operators import workload as W

LINE = "file_id long, row_idx int, member_pos int, employee string, project_code string, description string, " \
       "start_date date, end_date date, daily_hours double, location string"


def lines(spark, rows):
    day = dt.date(2025, 3, 3)
    return spark.createDataFrame(
        [(f, r, p, e, "P", "t", day, day, 1.0, "x") for f, r, p, e in rows], LINE
    )


def test_components_follow_long_chains(spark):
    # A chain a-b-c-...-l linked task by task, in two files, with repeats and a loner.
    names = [chr(ord("a") + i) for i in range(12)]
    rows = []
    for i in range(len(names) - 1):
        f = 1 + i % 2
        rows += [(f, 100 + i, 0, names[i + 1]), (f, 100 + i, 1, names[i]), (f, 100 + i, 2, names[i])]
    rows += [(3, 1, 0, "zed"), (3, 2, 0, "Ann"), (3, 2, 1, "ann")]
    got = {r.employee: (r.component, r.size) for r in TM.connected_people(lines(spark, rows)).collect()}
    expected = {n: ("a", 12) for n in names}
    expected.update({"zed": ("zed", 1), "Ann": ("Ann", 2), "ann": ("Ann", 2)})
    assert got == expected


def test_name_variants_fold_composition_and_case(spark):
    composed = "Diệp Khả Vân"
    decomposed = unicodedata.normalize("NFD", composed)
    rows = [(1, 9, 0, composed), (1, 10, 0, decomposed), (1, 11, 0, composed.upper()),
            (2, 9, 0, "An"), (2, 9, 1, "An"), (2, 10, 0, "Binh")]
    got = {(r.employee, r.n_lines, r.n_variants) for r in W.assignee_name_variants(lines(spark, rows)).collect()}
    assert got == {(composed, 1, 3), (decomposed, 1, 3), (composed.upper(), 1, 3)}


def test_frequent_assignees_threshold(spark):
    rows = [(1, i, 0, "hot") for i in range(150)] + [(1, 1000 + i, 0, f"p{i}") for i in range(850)]
    got = {r.employee: r.est_lines for r in W.frequent_assignees(lines(spark, rows)).collect()}
    assert got == {"hot": 150.0}
