"""Every report with reference SQL returns the same rows as that SQL run in DuckDB.

Runs at sf0.01 and on the small table copy with NULLs, repeats and repeated keys. Reports whose
order is part of the result are compared in order.
"""

from __future__ import annotations

import os

import pytest

from cohortkit.plans import reference_sql, reference_sql_names
from cohortkit.plans.catalog import REPORTS
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

ORDERED = {
    "priciest_dishes", "best_sellers", "top_critic_years", "supported_critic_years",
    "supported_user_years", "starts_by_month_number", "starts_by_month", "days_to_plan_histogram",
    "days_to_plan_bands", "dropped_years", "consensus_year_sales",
}

# Ordered by a key with possible ties: compare as a multiset and check order separately.
SORT_KEYS = {
    "ranked_ledger": ["customer_id", "order_date", "product_name"],
    "plan_popularity": ["-total_customers"],
    "plan_events_since": ["-mn_date"],
    "plan_events_after": ["-mn_date"],
}

DATASETS = ["sf0.01", "odd"]


def _root(data_root, name):
    return os.path.join(data_root, name)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    root = _root(data_root, request.param)
    return root, duck_for(root)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    df = REPORTS[name](spark, root)
    got = rows_of_spark(df)
    want = rows_of_duck(con, reference_sql(name))
    if name in ORDERED:
        assert_same_rows(got, want, ordered=True)
    else:
        assert_same_rows(got, want)
    if name in SORT_KEYS:
        assert_sorted(df.columns, got, SORT_KEYS[name])


def assert_sorted(columns, rows, keys):
    """Rows are ordered by ``keys`` (a leading '-' means descending), NULLs last."""
    def key(row):
        out = []
        for k in keys:
            desc = k.startswith("-")
            v = row[columns.index(k.lstrip("-"))]
            out.append((v is None, v if v is not None else 0, desc))
        return out

    for a, b in zip(rows, rows[1:]):
        for (an, av, desc), (bn, bv, _) in zip(key(a), key(b)):
            if an != bn:
                assert not an, (a, b)
                break
            if av != bv:
                assert (av > bv) if desc else (av < bv), (a, b)
                break
