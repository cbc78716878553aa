"""Labelled-line and meter jobs against SQL, and the random draws against
their stated properties."""

import pytest

from compare import assert_same, duck
from tidemark.operators import sequences


def _long(spark, series):
    rows = [("d", line, pos, v) for line, vals in series.items() for pos, v in enumerate(vals)]
    return spark.createDataFrame(rows, "dataset string, line_no int, pos int, value double")


def test_center_worked_example(spark):
    df = _long(spark, {1: [1.0, 2.0, None, None, None]})
    got = [r.value for r in sequences.center(df, ["dataset", "line_no"], ["dataset"]).orderBy("pos").collect()]
    assert got == [None, 1.0, 2.0, None, None]


def test_split_sections_worked_example(spark):
    df = _long(spark, {1: [float(i) for i in range(11)]})
    out = sequences.split_sections(df, ["dataset", "line_no"], ["dataset"], 3).orderBy("section", "pos").collect()
    by_section = {}
    for r in out:
        by_section.setdefault(r.section, []).append(r.value)
    assert by_section == {0: [0.0, 1.0, 2.0, 3.0], 1: [4.0, 5.0, 6.0, 7.0], 2: [8.0, 9.0, 10.0, None]}
