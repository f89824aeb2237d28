"""Every report with reference SQL, run over made-up edge tables and over empty tables.

The edge rows are invented for the test: downgrades direct and indirect, churn and return, two
events on one day, annual plans 0 to 400 days after a trial, unknown plans and dishes, NULL keys and
dates, years with four and five reviewed titles, scores that tie only after rounding, a mean of
exactly 1.025, purchases around a join date, repeated enrolments and January of two years.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortkit.plans import reference_sql, reference_sql_names
from cohortkit.plans.catalog import REPORTS
from cohortkit.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark
from tests.test_reference_sql import ORDERED

D = dt.date
UTC = dt.timezone.utc


def arrow_schema(ddl: str) -> pa.Schema:
    fields = []
    for part in ddl.split(", "):
        name, kind = part.split(" ", 1)
        m = re.match(r"decimal\((\d+),(\d+)\)", kind)
        typ = (pa.decimal128(int(m[1]), int(m[2])) if m else
               {"string": pa.string(), "date": pa.date32(), "int": pa.int32(), "bigint": pa.int64(),
                "timestamp": pa.timestamp("us", tz="UTC")}[kind])
        fields.append(pa.field(name, typ))
    return pa.schema(fields)


def write(folder: str, name: str, rows: list[tuple]) -> None:
    schema = arrow_schema(SCHEMAS[name])
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def till(customer, day, product, shift_hours=0):
    at = None if day is None else dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC)
    ordered = None if at is None else at + dt.timedelta(hours=shift_hours)
    received = (ordered or dt.datetime(2021, 1, 1, tzinfo=UTC)) + dt.timedelta(minutes=5)
    return (customer, day, product, ordered, received)


def edge_rows():
    j = D(2021, 1, 7)
    purchases = [till("A", j - dt.timedelta(days=1), 1), till("A", j, 2), till("A", j + dt.timedelta(days=6), 1),
                 till("A", j + dt.timedelta(days=7), 3), till("A", D(2022, 1, 3), 2), till("A", D(2022, 1, 3), 2),
                 till("B", D(2021, 1, 9), 1), till("B", D(2021, 1, 9), 2), till("B", D(2021, 1, 12), 3),
                 till("C", D(2021, 1, 1), 4), till("C", D(2021, 1, 2), 5), till("C", None, 1),
                 till(None, D(2021, 1, 3), 2), till("WALK-IN", D(2021, 1, 3), 1, shift_hours=14),
                 till("WALK-IN", D(2021, 1, 3), 1), till(" b", D(2021, 1, 4), 2), till("E", D(2021, 1, 10), 9),
                 till("E", D(2021, 1, 11), None)]
    dishes = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12), (4, None, 7), (5, "tea", None)]
    members = [("A", j), ("B", D(2021, 1, 9)), ("D", D(2021, 1, 5)), ("E", D(2021, 1, 10)),
               ("E", D(2021, 1, 10)), ("F", None), (None, D(2021, 1, 1))]
    plans = [(0, "trial", Decimal("0.00")), (1, "basic monthly", Decimal("9.90")),
             (2, "pro monthly", Decimal("19.90")), (3, "pro annual", Decimal("199.00")), (4, "churn", None)]
    t0 = dt.datetime(2020, 1, 1, tzinfo=UTC)

    def ev(c, p, day):
        return (c, p, day, t0 if day is None else dt.datetime(day.year, day.month, day.day, 9, tzinfo=UTC))

    subs = [ev(1, 0, D(2020, 1, 1)), ev(1, 2, D(2020, 1, 8)), ev(1, 1, D(2020, 3, 1)), ev(1, 0, D(2020, 1, 1)),
            ev(2, 2, D(2020, 2, 1)), ev(2, 4, D(2020, 3, 1)), ev(2, 1, D(2020, 4, 1)),
            ev(3, 0, D(2020, 1, 1)), ev(3, 4, D(2020, 1, 8)), ev(3, 1, D(2020, 2, 1)), ev(3, 4, D(2020, 5, 1)),
            ev(4, 0, D(2020, 1, 1)), ev(4, 1, D(2020, 1, 1)), ev(4, 3, D(2020, 6, 1)),
            ev(5, 9, D(2020, 5, 5)), ev(None, 0, D(2020, 1, 1)), ev(None, 3, D(2020, 2, 1)),
            ev(6, 1, None), ev(7, None, D(2020, 3, 3)), ev(8, 0, D(2020, 1, 31)), ev(8, 2, D(2020, 2, 7)),
            ev(8, 3, D(2020, 12, 31)), ev(9, 0, D(2020, 12, 1)), ev(9, 4, D(2020, 12, 8))]
    for i, days in enumerate([0, 29, 30, 359, 360, 400]):
        subs += [ev(20 + i, 0, D(2020, 1, 1)), ev(20 + i, 3, D(2020, 1, 1) + dt.timedelta(days=days))]

    sales, reviews = [], []

    def title(name, year, sold, critic, user, copies=1):
        sales.append((name, "PC", "Pub", "Dev", Decimal(sold), year))
        for _ in range(copies):
            reviews.append((name, None if critic is None else Decimal(critic), None if user is None else Decimal(user)))

    for i, s in enumerate(["5.00", "6.00", "7.00", "8.00"]):
        title(f"four-{i}", 2001, "1.00", s, s)
    for i, s in enumerate(["5.00", "6.00", "7.00", "8.00", "9.00"]):
        title(f"five-{i}", 2002, "2.00", s, None)
    title("both-null", 2003, "0.50", None, None)
    title("only-null-1", 2004, "0.20", None, None)
    title("only-null-2", 2004, "0.30", None, "3.00")
    title("exact-1", 2005, "0.10", "1.00", "1.00")
    title("exact-2", 2005, "0.10", "1.05", "1.05")
    for i, s in enumerate(["9.12", "9.13"]):
        title(f"round-a{i}", 2006, "0.40", s, s)
    for i, s in enumerate(["9.13", "9.12", "9.13"]):
        title(f"round-b{i}", 2007, "0.40", s, s)
    for y in range(2010, 2021):
        title(f"year-{y}", y, "1.50", "8.50" if y % 3 else "7.25", "6.00")
    title("twice-reviewed", 2010, "3.00", "9.90", "9.90", copies=2)
    sales.append(("year-2011", "Console", "Pub", "Dev", Decimal("4.00"), 2011))  # a title listed twice
    sales.append((None, "PC", "Pub", "Dev", Decimal("1.00"), 2012))
    sales.append(("no-year", "PC", "Pub", "Dev", Decimal("1.00"), None))
    reviews.append(("no-year", Decimal("2.00"), None))
    reviews.append(("never-sold", Decimal("4.00"), Decimal("4.00")))
    sales.append(("x" * 101, "P" * 65, "Pub", "Dev", None, 2013))
    return {"diner_purchases": purchases, "dishes": dishes, "memberships": members, "plans": plans,
            "subscriptions": subs, "game_sales": sales, "game_reviews": reviews}


@pytest.fixture(scope="module", params=["edge", "empty"])
def folder(request, data_root):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("articles", "news_feed"):
        shutil.copy(os.path.join(data_root, "odd", f"{name}.parquet"), root)
    rows = edge_rows()
    for name, data in rows.items():
        write(root, name, data if request.param == "edge" else [])
    return root, duck_for(root)


@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_sql_on_edge_tables(spark, folder, name):
    root, con = folder
    got = rows_of_spark(REPORTS[name](spark, root))
    want = rows_of_duck(con, reference_sql(name))
    assert_same_rows(got, want, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(set(REPORTS) - set(reference_sql_names())))
def test_other_reports_run_on_edge_tables(spark, folder, name):
    root, _ = folder
    rows = REPORTS[name](spark, root).collect()
    if name == "approx_spend_percentiles":
        assert len(rows) == 3
