"""Workbooks per group: every row is written, and no group overwrites another."""

from eventide.sinks.workbooks import export_workbooks


def test_groups_without_a_name_or_with_like_names_keep_their_rows(spark, tmp_path):
    rows = [("a/b", 1), ("a_b", 2), ("a_b", 3), (None, 4), ("None", 5)]
    found = export_workbooks(spark.createDataFrame(rows, "name string, n int"), "name", str(tmp_path)).collect()
    assert {r["group_key"]: r["rows"] for r in found} == {"a/b": 1, "a_b": 2, None: 1, "None": 1}
    assert len({r["path"] for r in found}) == 4
