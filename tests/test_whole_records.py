"""Rejoining export records that were split over several lines."""

from sentiflow.operators import whole_records as W


def test_records_cross_stretches(spark, monkeypatch):
    monkeypatch.setattr(W, "STRETCH", 2)
    # Made-up lines of two files; line numbers 4 to 7 hold one long record.
    lines = ["lost", "﻿" + W.HEADER, "1,a,Positive,one", "", "2,a,Positive,two", "more", "and", "more", "3,a,Positive,x"]
    rows = [(i, "a", i, line) for i, line in enumerate(lines)] + [(20, "b", 0, "tail"), (21, "b", 5, "7,b,Negative,y"), (22, "b", 5, "z")]
    got = {(r.line_id, r.export_file, r.n_lines, r.line) for r in W.whole_records(spark.createDataFrame(rows, "line_id long, export_file string, line_no int, line string")).collect()}
    assert got == {(2, "a", 1, "1,a,Positive,one"), (4, "a", 4, "2,a,Positive,two more and more"), (8, "a", 1, "3,a,Positive,x"), (21, "b", 2, "7,b,Negative,y z")}
