"""Raw-file readers: write the test tables out in their raw formats, read
them back, and compare (round trips), plus small hand-made files."""

import os
import tempfile

import numpy as np
import pandas as pd

from compare import duck
from conftest import data_dir
from tidemark.sources import files


def _fmt(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return ""
    return repr(v) if isinstance(v, float) else str(v)


def test_bar_files_round_trip(spark):
    con = duck(data_dir("sf0.001"))
    rows = con.execute("SELECT DISTINCT * FROM bar_rows ORDER BY source_file, line_no").fetchdf()
    work = tempfile.mkdtemp(prefix="barfiles-")
    for name, g in rows.groupby("source_file"):
        with open(os.path.join(work, name), "w") as fh:
            for r in g.itertuples():
                if r.bar_time is None and pd.isna(r.open) and pd.isna(r.close):
                    fh.write(f"{r.bar_date}\n")
                else:
                    fh.write(",".join(_fmt(v) for v in [r.bar_date, r.bar_time, r.open, r.high, r.low, r.close,
                                                          None if pd.isna(r.volume) else int(r.volume)]) + "\n")
    got = files.read_bar_files(spark, work).toPandas().sort_values(["source_file", "line_no"])
    assert len(got) == len(rows)
    assert list(got.source_file) == list(rows.source_file)
    assert list(got.line_no) == list(rows.line_no)
    assert list(got.bar_date) == list(rows.bar_date)
    for c in ["open", "close"]:
        a, b = got[c].to_numpy(dtype=float), rows[c].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)) and np.allclose(a[~np.isnan(a)], b[~np.isnan(b)])


def test_labelled_files_round_trip(spark):
    con = duck(data_dir("sf0.001"))
    rows = con.execute("SELECT * FROM labelled_lines ORDER BY dataset, split, line_no").fetchdf()
    work = tempfile.mkdtemp(prefix="tsv-")
    for (ds, sp), g in rows.groupby(["dataset", "split"]):
        with open(os.path.join(work, f"{ds}_{sp}.tsv"), "w") as fh:
            for line in g.sort_values("line_no").line:
                fh.write(line + "\n")
    got = files.read_labelled_files(spark, work).toPandas().sort_values(["dataset", "split", "line_no"])
    assert got.reset_index(drop=True).equals(rows[["dataset", "split", "line_no", "line"]].reset_index(drop=True)
                                             .astype(got.dtypes.to_dict()))


def test_npy_and_wide_and_meter_files(spark):
    work = tempfile.mkdtemp(prefix="raw-")
    a = np.arange(12, dtype=float).reshape(4, 3)
    np.save(os.path.join(work, "m.npy"), a)
    got = files.read_npy_files(spark, work).orderBy("pos").collect()
    assert [list(r["values"]) for r in got] == a.tolist()
    # made-up wide table with a missing cell
    with open(os.path.join(work, "wide.csv"), "w") as fh:
        fh.write("date,OT,MT_001\n2025-01-01 00:00:00,1.5,2\n2025-01-01 01:00:00,,3.25\n")
    wide = files.read_wide_csv(spark, os.path.join(work, "wide.csv"), "date").orderBy("ts", "variable").collect()
    assert [(r.variable, r.value) for r in wide] == [("MT_001", 2.0), ("OT", 1.5), ("MT_001", 3.25), ("OT", None)]
    # made-up meter file with decimal commas
    with open(os.path.join(work, "meters.txt"), "w") as fh:
        fh.write(";MT_001;MT_002\n2012-01-01 00:15:00;0;12,5\n2012-01-01 00:30:00;1,25;\n")
    m = files.read_meter_csv(spark, os.path.join(work, "meters.txt")).orderBy("reading_at", "meter").collect()
    assert [(r.meter, r.kw) for r in m] == [("MT_001", "0"), ("MT_002", "12,5"), ("MT_001", "1,25"), ("MT_002", "")]


def test_arff_reader(spark):
    work = tempfile.mkdtemp(prefix="arff-")
    # made-up two-channel relational file
    text = ("@relation demo\n@attribute input relational\n@end input\n@attribute class {a,b}\n@data\n"
            "'1,2,3\\n4,?,6',a\n'7,8,9\\n10,11,12',b\n")
    with open(os.path.join(work, "demo_TRAIN.arff"), "w") as fh:
        fh.write(text)
    got = files.read_arff_series(spark, work).orderBy("line_no", "channel", "pos").collect()
    assert [(r.label, r.channel, r.pos, r.value) for r in got[:6]] == [
        ("a", 0, 0, 1.0), ("a", 0, 1, 2.0), ("a", 0, 2, 3.0), ("a", 1, 0, 4.0), ("a", 1, 1, None), ("a", 1, 2, 6.0)]
    assert len(got) == 12
