"""Merged properties, comparison of loads, and removal of old ones.

All properties are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from estatekit.functions.folding import fold_key_text
from estatekit.plans import comparison
from estatekit.plans.comparison import compare_loads
from estatekit.plans.merging import merge_published
from estatekit.schemas import (HOA_DETAILS, LOAD_TABLES, PROPERTIES, PROPERTY_ATTRIBUTES, RECORD_FILES, REHAB_ESTIMATES,
                               VALUATIONS, table_schema)
from estatekit.sources import publish, retention
from estatekit.sources.tables import ListingTables, read_tables


def published(spark, root):
    return ListingTables(*[publish.read_published(spark, root, RECORD_FILES[role]) for role in ("properties", "hoa", "rehab", "valuations")])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_merging_equals_a_plain_loop_and_settles(spark, request, scratch, which):
    t = read_tables(spark, request.getfixturevalue(which))
    report = merge_published(spark, t, scratch).collect()
    groups = defaultdict(list)
    for row in sorted(t.properties.collect(), key=lambda r: r.id):
        groups[fold_key_text(row.property_id)].append(row)
    children = [Counter(fold_key_text(r.property_id) for r in child.select("property_id").collect())
                for child in (t.hoa, t.rehab, t.valuations)]
    want = set()
    for key, rows in groups.items():
        merged = [next((r[a] for r in rows if r[a] not in (None, "")), rows[0][a]) for a in PROPERTY_ATTRIBUTES]
        want.add((rows[0].id, rows[0].property_id, *merged, len(rows), *[c[key] for c in children]))
    assert {tuple(r) for r in report} == want and len(report) == len(want)
    assert any(r.merged_rows > 1 for r in report)

    once = published(spark, scratch)
    merge_published(spark, once, scratch)
    for (name, before), (_, after), (_, given) in zip(once.named(), published(spark, scratch).named(), t.named()):
        assert Counter(map(str, before.collect())) == Counter(map(str, after.collect())), name
        assert name == "property_records" or before.count() == given.count()


def load_of(spark, homes: dict, dues: list, values: list) -> dict:
    """A load with a city per property, and lists of (property, amount)."""
    def table(name, rows):
        schema = table_schema(name)
        return spark.createDataFrame([tuple(({"id": i} | row).get(c) for c in schema.names) for i, row in enumerate(rows)], schema)

    return {PROPERTIES: table(PROPERTIES, [{"property_id": p, "city": c} for p, c in homes.items()]),
            HOA_DETAILS: table(HOA_DETAILS, [{"property_id": p, "dues": Decimal(v)} for p, v in dues]),
            REHAB_ESTIMATES: table(REHAB_ESTIMATES, []),
            VALUATIONS: table(VALUATIONS, [{"property_id": p, "estimated_value": Decimal(v)} for p, v in values])}


def test_comparison_counts_repeats_but_not_order(spark):
    old = load_of(spark, {"same": None, "moved": "A", "gone": "A", "dues": "A"}, [("same", 1), ("same", 2), ("dues", 1), ("gone", 3)],
                  [("moved", 5)])
    new = load_of(spark, {"new": "A", "dues": "A", "moved": None, "same": None}, [("same", 2), ("dues", 1), ("dues", 1), ("same", 1)],
                  [("moved", 6), ("new", 1)])
    want = {"same": ("unchanged", ""), "moved": ("changed", "city,valuations"), "gone": ("removed", ""), "new": ("added", ""),
            "dues": ("changed", "hoa_details")}
    assert {r[0]: tuple(r)[1:] for r in compare_loads(old, new).collect()} == want
    swapped = {"gone": ("added", ""), "new": ("removed", "")}
    assert {r[0]: tuple(r)[1:] for r in compare_loads(new, old).collect()} == want | swapped


def test_only_properties_of_both_loads_have_their_rows_compared(spark, monkeypatch):
    rows, write = {}, comparison.written_once

    def counted(df, purpose):
        written = write(df, purpose)
        rows[purpose] = written.count()
        return written

    monkeypatch.setattr(comparison, "written_once", counted)
    old = load_of(spark, {"a": "A", "b": "A"}, [("a", 1), ("b", 1)], [])
    new = load_of(spark, {"b": "A", "c": "A", "d": "A"}, [("b", 2), ("c", 1), ("d", 1)], [])
    assert {tuple(r) for r in compare_loads(old, new).collect()} == \
        {("a", "removed", ""), ("b", "changed", "hoa_details"), ("c", "added", ""), ("d", "added", "")}
    assert rows == {"compared-properties": 4, "shared-properties": 1, "differing-tables": 1}


def stored_files(root: str) -> set[str]:
    """Versions with a table folder (their short progress logs stay)."""
    return {os.path.relpath(folder, f"{root}/loads").split(os.sep)[0]
            for folder, _, _ in os.walk(f"{root}/loads") if os.path.basename(folder).startswith("attempt-")}


def test_old_loads_go_and_loads_in_use_stay(spark, scratch):
    tables = {name: spark.range(2) for name in LOAD_TABLES}
    for version in "abcde":
        publish.publish(spark, scratch, tables, version)
    publish.write_table(spark, scratch, "stopped", PROPERTIES, spark.range(1), log_progress=False)
    expire = lambda **more: {r.version: (r.status, r.record_count) for r in retention.expire_loads(spark, scratch, keep=2, **more).collect()}

    want = {"e": ("current", 8), "d": ("kept", 8), "c": ("removed", 0), "b": ("removed", 0), "a": ("in_use", 8)}
    with retention.hold(spark, scratch, "a"):
        assert expire() == want and stored_files(scratch) == {"a", "d", "e", "stopped"}  # it may still be running
        assert expire(stopped_after=dt.timedelta(0)) == want and stored_files(scratch) == {"a", "d", "e"}
        assert expire() == want
    with pytest.raises(retention.LoadExpired):
        with retention.hold(spark, scratch, "b"):
            pass
    assert expire()["a"] == ("removed", 0) and stored_files(scratch) == {"d", "e"}
    assert not publish.is_stored(spark, scratch, "a") and publish.is_stored(spark, scratch, "d")


def test_only_folders_of_this_process_are_deleted(spark, scratch, monkeypatch):
    for version in "ab":
        publish.publish(spark, scratch, {name: spark.range(1) for name in LOAD_TABLES}, version)
    tables = publish.tables_written_here(scratch)
    monkeypatch.setattr(publish, "_made_here", {})  # as another process sees them
    report = {r.version: (r.status, r.record_count) for r in retention.expire_loads(spark, scratch, keep=1).collect()}
    assert report == {"b": ("current", 4), "a": ("expired", 4)} and stored_files(scratch) == {"a", "b"}
    with pytest.raises(PermissionError):
        publish.delete_written_here(spark, tables[0])
