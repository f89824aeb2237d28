"""CSV round trips keep quotes, commas, line breaks, spaces, NULL and empty text apart."""

from __future__ import annotations

import os
import tempfile

import pytest

from cohortkit.sources.files import read_csv, read_csv_inferred, write_csv

SCHEMA = "id int, txt string"


def test_round_trip_keeps_text_exactly(spark):
    # Made-up awkward values for the test.
    rows = [(1, 'say "hi", then go'), (2, "two\nlines"), (3, "  padded  "), (4, ""), (5, None),
            (6, "café, naïve"), (7, "back\\slash"), (8, '"'), (9, ","), (10, "\\N")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    write_csv(df, path)
    back = sorted(map(tuple, read_csv(spark, path, SCHEMA, multiline=True).collect()))
    assert back == sorted(rows)
    header = open(os.path.join(path, sorted(f for f in os.listdir(path) if f.endswith(".csv"))[0])).readline()
    assert header.strip() == "id,txt"
    inferred = read_csv_inferred(spark, path, multiline=True)
    assert sorted(map(tuple, inferred.collect())) == sorted(rows)


def test_typed_load_fails_on_a_bad_row(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "bad.csv"), "w") as f:
        f.write("id,txt\n1,ok\nnot-a-number,bad\n")
    with pytest.raises(Exception):
        read_csv(spark, folder, SCHEMA).collect()


def test_write_refuses_an_existing_folder(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    df = spark.createDataFrame([(1, "a")], SCHEMA)
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)
