"""Loads, restores and clean-ups of the warehouse, also after a stop and side by side."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlens.sources.files import Folder
from ledgerlens.sources.warehouse import Warehouse


def counts(warehouse, *names):
    return [warehouse.read(n).count() for n in names]


def segments(root, table):
    return sorted(n for n in os.listdir(f"{root}/{table}") if not n.startswith("."))


@pytest.fixture
def warehouse(spark, scratch):
    return Warehouse(spark, f"{scratch}/wh")


def test_a_write_after_an_unfinished_log_entry_is_visible(spark, warehouse):
    warehouse.write("t", spark.range(3))
    # What a run leaves that stops while it writes its entry.
    with open(f"{warehouse.root}/_log/_draft-stopped", "w") as file:
        file.write('{"tab')
    os.mkdir(f"{warehouse.root}/_log/000000000002")
    warehouse.write("t", spark.range(5))
    assert counts(warehouse, "t") == [5]


def test_two_writers_at_once(spark, warehouse):
    writers = [Warehouse(spark, warehouse.root) for _ in range(6)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda w: w.write_all({"a": spark.range(7), "b": spark.range(2)}), writers))
    assert counts(warehouse, "a", "b") == [7, 2]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda w: w.write("a", spark.range(1), "append"), writers))
    assert counts(warehouse, "a", "b") == [13, 2]


def test_tables_of_one_load_change_together(spark, warehouse):
    warehouse.write_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception):
        warehouse.write_all({"a": spark.range(9), "b": spark.range(9).selectExpr("raise_error('stopped') id")})
    assert counts(warehouse, "a", "b") == [1, 1]


def test_cleanup_deletes_only_what_is_old_and_unused(spark, warehouse):
    for n in (3, 4, 5):
        warehouse.write("t", spark.range(n))
    warehouse.write("t", spark.range(1), "append")
    with pytest.raises(Exception):
        warehouse.write("t", spark.range(9).selectExpr("raise_error('stopped') id"))
    assert warehouse.cleanup(3600).deleted == [] and len(segments(warehouse.root, "t")) == 5
    assert len(warehouse.cleanup(0).deleted) == 3
    assert [tuple(r) for r in warehouse.stored_rows(["t"]).collect()] == [("t", 6)]
    assert counts(warehouse, "t") == [6]
    again = warehouse.cleanup(0)
    assert again.deleted == again.remaining == [] and counts(warehouse, "t") == [6]


def test_cleanup_lists_what_other_runs_left(spark, warehouse):
    Warehouse(spark, warehouse.root).write("t", spark.range(3))
    warehouse.write("t", spark.range(4))
    found = warehouse.cleanup(0)
    assert found.deleted == [] and len(found.remaining) == 1 and len(segments(warehouse.root, "t")) == 2


def test_cleanup_stopped_half_way(spark, warehouse, monkeypatch):
    for n in (3, 4, 5):
        warehouse.write("t", spark.range(n))
    first = warehouse.loads()[0].name

    def stop(self, name):
        raise KeyboardInterrupt
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(Folder, "delete", stop)
        warehouse.cleanup(0)
    assert counts(warehouse, "t") == [5]
    old = [s.rsplit("/", 1)[-1] for s in segments(warehouse.root, "t") if s.startswith("_old")]
    assert len(old) == 1
    warehouse.cleanup(0)
    with pytest.raises(LookupError, match="no longer stored"):
        warehouse.restore(first)
    assert counts(warehouse, "t") == [5]


def test_restore(spark, warehouse):
    with pytest.raises(LookupError):
        warehouse.restore()
    warehouse.write_all({"a": spark.range(3), "b": spark.range(4)})
    warehouse.write("a", spark.range(1), "append")
    warehouse.write_all({"a": spark.range(0), "b": spark.range(9)})
    for _ in range(2):
        warehouse.restore()
        assert counts(warehouse, "a", "b") == [4, 4]
    warehouse.restore(warehouse.loads()[0].name)
    assert counts(warehouse, "a", "b") == [3, 4]
    with pytest.raises(LookupError):
        warehouse.restore("unknown")
    warehouse.write("a", spark.range(8))
    assert counts(warehouse, "a", "b") == [8, 4]
