"""Structured Streaming jobs over the till stream and the plan-change log.

Inputs are folders of Parquet files that Spark's file source picks up as they land. Each job keeps
its progress and any aggregation state in a checkpoint folder on shared storage, so a stopped or
failed query resumes where it left off: the file source replays exactly the files of an unfinished
micro-batch, state is restored to the last committed batch, and the sinks are idempotent.
"""
