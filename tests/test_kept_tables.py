"""Tables at a lasting location: all of a change shows, or nothing."""

import pytest

from contrail.operators.kept_tables import ConcurrentChange, KeptTables


def test_changes_show_at_once_or_not_at_all(spark, tmp_path):
    kept = KeptTables(spark, f"{tmp_path}/tables")
    one, two = spark.range(3), spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "day int, name string")
    assert kept.read("one") is None and kept.notes() == {}
    with kept.change() as change:
        change.replace(one, "one")
        change.replace_parts(two, "two", "day", [], spread_by="name")
        change.note(step=1)
    with pytest.raises(ZeroDivisionError), kept.change() as change:
        change.replace(spark.range(9), "one")
        change.note(step=1 / 0)
    later = KeptTables(spark.newSession(), f"{tmp_path}/tables")
    assert later.read("one").count() == 3 and later.notes() == {"step": 1}
    with later.change() as change:
        change.append(one, "one")
        change.replace_parts(spark.createDataFrame([(3, "d")], two.schema), "two", "day", [2], spread_by="name")
    assert kept.read("one").count() == 6 and kept.read("two").schema == two.schema
    assert sorted(map(tuple, kept.read("two").collect())) == [(1, "a"), (3, "d")]
    with kept.change() as change:
        change.replace_parts(two.limit(0), "two", "day", [1, 3], spread_by="name")
    assert kept.read("two").count() == 0 and kept.read("two").columns == ["day", "name"]


def test_the_second_of_two_changes_at_once_fails(spark, tmp_path):
    kept = KeptTables(spark, f"{tmp_path}/tables")
    with pytest.raises(ConcurrentChange), kept.change() as slow:
        with kept.change() as fast:
            fast.replace(spark.range(1), "table")
        slow.replace(spark.range(2), "table")
    assert kept.read("table").count() == 1


def test_columns_made_after_rows_are_dealt(spark, tmp_path):
    kept = KeptTables(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, day string")
    with kept.change() as change:
        change.replace_parts(rows, "t", "day", [], spread_by="id", finish=lambda dealt: dealt.selectExpr("id", "id * 2 AS twice", "day"))
    assert sorted(tuple(r) for r in kept.read("t").collect()) == [(1, 2, "a"), (2, 4, "b")]
