"""Physical plans of the reports: no Python evaluation, no Cartesian products, filters reach scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from cohortkit.plans.catalog import REPORTS

# Jobs that write tables or run streams are left out: their plans are reads of what they wrote.
WRITING = ("load_", "stream_", "stage_articles", "normalize_article_descriptions", "materialize_",
           "member_registry", "customers_per_period", "clean_purchase_log", "archive_search_index")
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(n for n in REPORTS if not n.startswith(WRITING)))
def test_plan_stays_in_the_jvm(spark, data_root, name):
    text = plan_text(REPORTS[name](spark, os.path.join(data_root, "sf0.001")))
    found = [op for op in FORBIDDEN if op in text]
    assert not found, f"{name}: {found}"


def test_filters_and_columns_reach_the_scan(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    text = plan_text(REPORTS["article_feed"](spark, root))
    assert "StringStartsWith(article_key,1754)" in text
    text = plan_text(REPORTS["plan_events_since"](spark, root))
    assert "GreaterThanOrEqual(start_date,2020-01-01)" in text
    assert "ReadSchema: struct<plan_id:int,start_date:date>" in text
