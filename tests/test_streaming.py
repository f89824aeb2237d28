"""Streaming jobs over files that land in several drops, with a stop and resume in between.

The till rows and plan log of the small odd tables are cut into files by arrival time; the second
drop also carries rows with old business dates (late rows). After both runs, each job's table must
equal the batch answer over the whole input, so nothing was lost or counted twice on resume.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortkit.plans import reference_sql, streams
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

FILES = 6


def _drop(landing: str, table, name: str, parts: list[int], order_col: str) -> None:
    rows = table.sort_by(order_col)
    n = rows.num_rows
    for i in parts:
        chunk = rows.slice(i * n // FILES, (i + 1) * n // FILES - i * n // FILES)
        if i == FILES - 1:
            # Late rows: the oldest rows arrive again in the last file (made-up repeats).
            chunk = pa.concat_tables([chunk, rows.slice(0, min(50, n))])
        path = os.path.join(landing, f"{name}-{i:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def landing(data_root):
    src = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("dishes", "memberships", "plans"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), folder)
    till = pq.read_table(os.path.join(src, "diner_purchases.parquet"))
    log = pq.read_table(os.path.join(src, "subscriptions.parquet"))
    return folder, till, log


def _expected_inputs(folder: str, till, log):
    """A folder with the whole input as the batch SQL sees it (late repeats included)."""
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in ("dishes", "memberships", "plans"):
        shutil.copy(os.path.join(folder, f"{t}.parquet"), whole)
    parts = [pq.read_table(os.path.join(folder, f)) for f in sorted(os.listdir(folder))
             if f.startswith("diner_purchases-")]
    pq.write_table(pa.concat_tables(parts), os.path.join(whole, "diner_purchases.parquet"))
    parts = [pq.read_table(os.path.join(folder, f)) for f in sorted(os.listdir(folder))
             if f.startswith("subscriptions-")]
    pq.write_table(pa.concat_tables(parts), os.path.join(whole, "subscriptions.parquet"))
    return whole


def test_changelog_replays_and_snapshots(spark):
    from cohortkit.streaming.changelog import KeyedChangelog

    log = KeyedChangelog(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t", ["k"], "k string, v long",
                         epoch_batches=2)
    batches = [[("a", 1), (None, 5)], [("a", 2), ("b", 1)], [("b", 7)], [("c", 3)], [("a", 9)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, v long")
        log.append_and_compact(df, i, every=2)
        if i == 2:
            log.append_and_compact(df, i, every=2)  # a replayed batch, including its snapshot
    got = sorted(map(tuple, log.current(spark).collect()), key=str)
    assert got == sorted([("a", 9), (None, 5), ("b", 7), ("c", 3)], key=str)


def test_tables_stored_as_folders_are_read(spark, data_root):
    src, folder = os.path.join(data_root, "odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(src, "dishes.parquet"), folder)
    spark.read.parquet(os.path.join(src, "diner_purchases.parquet")).repartition(3).write.parquet(
        os.path.join(folder, "diner_purchases.parquet"))
    spark.read.parquet(f"{folder}/diner_purchases.parquet").write.parquet(f"{folder}/diner_purchases_old.parquet")
    want = rows_of_duck(duck_for(src), reference_sql("loyalty_points"))
    assert_same_rows(rows_of_spark(streams.stream_loyalty_points(spark, folder)), want)
    with pytest.raises(Exception):
        streams.stream_subscription_status(spark, folder)


def test_late_rows_correct_closed_visits(spark):
    """Made-up till rows: the last file brings a row that joins two closed visits and one that opens another."""
    import datetime as dt

    from cohortkit.sources.tables import SCHEMAS
    from cohortkit.streaming.histories import late_visit_parts

    folder, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))

    def bring(name: str, times: list[str]) -> None:
        at = [dt.datetime.fromisoformat(f"2021-03-01T{t}+00:00") for t in times]
        df = spark.createDataFrame([("C1", t.date(), 1, t, t) for t in at], SCHEMAS["diner_purchases"]).coalesce(1)
        df.write.parquet(f"{folder}/diner_purchases-{name}.parquet")

    def visits():
        df = streams.stream_diner_visits(spark, folder, state_dir=state, max_files_per_trigger=1).orderBy("visit_start")
        return [(f"{r.visit_start:%H:%M}", f"{r.visit_end:%H:%M}", r["items"]) for r in df.collect()]

    bring("0", ["10:00", "10:00", "11:40", "20:00"])
    assert visits() == [("10:00", "10:00", 2), ("11:40", "11:40", 1), ("20:00", "20:00", 1)]
    assert late_visit_parts(spark, state).count() == 0
    bring("1", ["10:50", "14:00", "21:00"])
    assert visits() == [("10:00", "11:40", 4), ("14:00", "14:00", 1), ("20:00", "21:00", 2)]
    assert sorted(f"{r.visit_start:%H:%M}" for r in late_visit_parts(spark, state).collect()) == ["10:50", "14:00"]


def test_a_late_plan_splits_a_move(spark):
    from cohortkit.streaming.histories import corrections

    # Made-up arrivals: entry (start day, plan, batch), with batch 2 as the current one.
    cases = [([(1, 0, 1), (9, 4, 1), (5, 2, 2)], {(0, 4): (-1, -1), (0, 2): (1, 1), (2, 4): (1, 1)}),
             ([(1, 0, 1), (1, None, 2)], {(None, 0): (1, 1)}), ([(1, 0, 1), (1, 0, 2)], {}), ([(1, 1, 2)], {}),
             ([(1, 1, 1), (2, 1, 1), (3, 1, 2)], {(1, 1): (1, 0)})]
    for seen, want in cases:
        df = spark.createDataFrame([(seen, 2)], "seen array<struct<start_date int, plan_id int, arrived int>>, now int")
        assert {(r.from_plan, r.to_plan): (r.transitions, r.customers) for r in corrections(df).collect()} == want
