"""Operators that prepare text corpora and related tables for training language models.

Nothing else in the library imports this subpackage. Each module holds one operator with its own
general interface; :mod:`cohortkit.llm.queries` applies them to whole tables.
"""
