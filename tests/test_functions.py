"""Column expressions on hand-built rows, including odd ones (NULLs, zero sizes, bad JSON)."""

import datetime as dt
import math

import pytest

from pixlake.functions import (
    extension_of,
    folder_of,
    is_candidate,
    merge_tag_lists,
    parse_utc_timestamp,
    strip_file_scheme,
    structural_tags,
    utc_month,
    valid_json_array,
    valid_json_object,
)
from pixlake.operators.stats import distinct_rows


@pytest.mark.parametrize(
    "w,h,expected",
    [
        (512, 512, ["square_like"]),
        (300, 200, ["square_like"]),
        (301, 200, ["wide"]),
        (200, 300, ["portrait_orientation"]),
        (67, 100, ["square_like", "low_res"]),
        (256, 256, ["square_like", "low_res"]),
        (1024, 1024, ["square_like", "high_res"]),
        (0, 100, []),
        (None, 100, []),
        (-5, 10, []),
    ],
)
def test_structural_tags(spark, w, h, expected):
    df = spark.createDataFrame([(w, h)], "w int, h int")
    assert df.select(structural_tags("w", "h")).first()[0] == expected


def test_merge_keeps_first_occurrence(spark):
    df = spark.createDataFrame([(["wide", "urban"], ["wide", "high_res"]), (None, ["a"])], "a array<string>, b array<string>")
    got = [r[0] for r in df.select(merge_tag_lists("a", "b")).collect()]
    assert got == [["wide", "urban", "high_res"], ["a"]]


def test_timestamp_spellings_parse_as_utc(spark):
    rows = [
        ("2024-03-05T14:00:00+00:00",),
        ("2024-03-05T14:00:00Z",),
        ("2024-03-05 14:00:00",),
        ("2024-05-04T11:23:01.660700+00:00",),
        ("not a time",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t string").select(parse_utc_timestamp("t").alias("ts"))
    got = [r.ts for r in df.collect()]
    want = dt.datetime(2024, 3, 5, 14, 0, 0)
    assert got[:3] == [want, want, want]
    assert got[3] == dt.datetime(2024, 5, 4, 11, 23, 1, 660700)
    assert got[4] is None and got[5] is None
    month = df.select(utc_month("ts")).first()[0]
    assert month == dt.date(2024, 3, 1)


def test_json_validity(spark):
    df = spark.createDataFrame([('["a", "b"]', '{"a": 0.5}'), ('["squ', '{"a": 0.5'), (None, None)], "t string, s string")
    got = [tuple(r) for r in df.select(valid_json_array("t"), valid_json_object("s")).collect()]
    assert got == [(True, True), (False, False), (False, False)]


def test_paths(spark):
    df = spark.createDataFrame(
        [("file:/srv/a b/été/IMG.JPG",), ("/x/notes.txt",), ("/x/._hidden.PnG",), ("/x/noext",)], "p string"
    )
    got = df.select(strip_file_scheme("p"), extension_of("p"), is_candidate("p"), folder_of("p")).collect()
    assert tuple(got[0]) == ("/srv/a b/été/IMG.JPG", "jpg", True, "file:/srv/a b/été")
    assert tuple(got[1])[1:3] == ("txt", False)
    assert tuple(got[2])[1:3] == ("png", True)
    assert tuple(got[3])[1:3] == ("", False)


def test_distinct_rows_collapses_only_exact_repeats(spark):
    rows = [("a", None, 1.0), ("a", None, 1.0), ("a", "x", 1.0), ("a", None, 2.0), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "k string, v string, n double")
    got = sorted(distinct_rows(df, ["k"]).collect(), key=repr)
    assert len(got) == 4
    assert sorted(repr(tuple(r)) for r in df.distinct().select("k").collect()) == sorted(repr(tuple(r)) for r in got)
