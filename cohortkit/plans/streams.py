"""Streaming jobs run over the tables under ``root`` as their landing folder.

Each function streams the input table's files from ``root`` until it has caught up, then returns the
job's result table. ``state_dir`` names the job's checkpoint and output folder on shared storage;
passing the same folder again resumes the job (only newly landed files are processed). Without one,
a fresh folder under the session's shared folder is used, so the whole input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.session import run_folder
from cohortkit.sources.tables import read_table
from cohortkit.streaming import histories, jobs
from cohortkit.streaming.sources import read_stream


def _till(spark, root, max_files):
    return read_stream(spark, root, "diner_purchases", max_files_per_trigger=max_files)


def _wait(queries) -> None:
    """Wait for every query to stop, then raise the first failure (a rerun resumes from the
    checkpoints, so no query may still be running when this returns or raises)."""
    queries = queries if isinstance(queries, list) else [queries]
    errors = []
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as exc:  # the failure is re-raised once all queries have stopped
            errors.append(exc)
    if errors:
        raise errors[0]


def stream_purchase_ledger(spark: SparkSession, root: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The member-flagged purchase ledger, built by a stream over the till files."""
    state_dir = state_dir or run_folder(spark, "purchase_ledger_stream")
    _wait(jobs.start_purchase_ledger(_till(spark, root, max_files_per_trigger),
                                     read_table(spark, root, "memberships"),
                                     read_table(spark, root, "dishes"), state_dir))
    return jobs.purchase_ledger_table(spark, state_dir)


def stream_daily_revenue(spark: SparkSession, root: str, state_dir: str | None = None,
                         compact_every: int = 50,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Items, revenue and distinct customers per business day, kept by streams over the till files."""
    state_dir = state_dir or run_folder(spark, "daily_revenue_stream")
    _wait(jobs.start_daily_revenue(_till(spark, root, max_files_per_trigger),
                                   read_table(spark, root, "dishes"), state_dir,
                                   compact_every=compact_every))
    return jobs.daily_revenue_table(spark, state_dir)


def stream_loyalty_points(spark: SparkSession, root: str, state_dir: str | None = None,
                          compact_every: int = 50,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Loyalty points per customer, kept by a stream over the till files."""
    state_dir = state_dir or run_folder(spark, "loyalty_points_stream")
    _wait(jobs.start_loyalty_points(_till(spark, root, max_files_per_trigger),
                                    read_table(spark, root, "dishes"), state_dir,
                                    compact_every=compact_every))
    return jobs.loyalty_points_table(spark, state_dir)


def stream_subscription_status(spark: SparkSession, root: str, state_dir: str | None = None,
                               compact_every: int = 50,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Each subscriber's current plan, kept by a stream over the plan-change log."""
    state_dir = state_dir or run_folder(spark, "subscription_status_stream")
    log = read_stream(spark, root, "subscriptions", max_files_per_trigger=max_files_per_trigger)
    _wait(jobs.start_subscription_status(log, state_dir, compact_every=compact_every))
    return jobs.subscription_status_table(spark, state_dir)


def stream_plan_transitions(spark: SparkSession, root: str, state_dir: str | None = None, compact_every: int = 50,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Counts of direct plan-to-plan moves, kept by a stream over the plan-change log and corrected by late rows."""
    state_dir = state_dir or run_folder(spark, "plan_transitions_stream")
    log = read_stream(spark, root, "subscriptions", max_files_per_trigger=max_files_per_trigger)
    _wait(histories.start_plan_transitions(log, state_dir, compact_every=compact_every))
    return histories.plan_transitions_table(spark, state_dir)


def stream_diner_visits(spark: SparkSession, root: str, state_dir: str | None = None, compact_every: int = 50,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each customer's visits to the diner, kept by a stream over the till files and corrected by late rows."""
    state_dir = state_dir or run_folder(spark, "diner_visits_stream")
    _wait(histories.start_diner_visits(_till(spark, root, max_files_per_trigger), state_dir, compact_every=compact_every))
    return histories.diner_visits_table(spark, state_dir)
