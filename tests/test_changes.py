"""Differences between two versions of a table, with worked-out results."""

from threadlens.operators.changes import version_changes


def test_changes_of_small_versions(spark):
    kind = "id string, a string, n int"
    old = spark.createDataFrame([("same", "x", 1), ("gone", "x", 1), ("twice", "x", 1), ("twice", "y", None), ("less", "x", 1),
                                 ("less", "x", 1), ("null", None, 1), ("swap", "x", 1), ("swap", "y", 2), (None, "x", 1)], kind)
    new = spark.createDataFrame([("same", "x", 1), ("twice", "y", None), ("twice", "x", 1), ("less", "x", 1), ("null", "", 2),
                                 ("new", None, None), ("swap", "x", 2), ("swap", "y", 1), (None, "x", 3)], kind)
    assert sorted(map(tuple, version_changes(old, new, "id").collect()), key=str) == sorted([
        ("gone", "removed", None), ("less", "changed", "a, n"), ("null", "changed", "a, n"), ("new", "added", None),
        ("swap", "changed", ""), (None, "changed", "n")], key=str)
    assert version_changes(old, old.repartition(3), "id").isEmpty()
