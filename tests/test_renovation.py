"""Changes to renovation estimates, the audit of their texts, and resale margins."""

from __future__ import annotations

from decimal import Decimal

import pytest

from estatekit.plans import renovation as R
from oracle import assert_same_rows, duck_connection

CASES = [
    ("apply_rehab_updates", R.apply_rehab_updates_job, R.APPLY_REHAB_UPDATES_SQL),
    ("rehab_scope_audit", R.rehab_scope_audit_job, R.REHAB_SCOPE_AUDIT_SQL),
    ("renovation_resale_margin", R.renovation_resale_margin_job, R.RENOVATION_RESALE_MARGIN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck_connection(folder), sql)


REHAB = "id long, property_id string, estimate_amount decimal(12,2), calculation_amount decimal(12,2), scope string"


def test_changes_apply_in_order_of_time_and_only_once(spark):
    rehab = spark.createDataFrame([(1, "a", Decimal(10), None, "old"), (2, "b", Decimal(5), None, None)], REHAB)
    changes = spark.sql("""
        SELECT * FROM VALUES
          (3L, 1L, timestamp'2024-03-01', 30.00BD, null, null),
          (4L, 1L, timestamp'2024-02-01', 20.00BD, 7.00BD, ''),
          (4L, 1L, timestamp'2024-02-01', 20.00BD, 7.00BD, ''),
          (5L, 1L, timestamp'2024-03-01', null, 0.00BD, null),
          (6L, 9L, timestamp'2024-03-01', 1.00BD, null, null),
          (7L, null, timestamp'2024-03-01', 1.00BD, null, null)
        AS t(change_id, rehab_id, changed_at, estimate_amount, calculation_amount, scope)""")
    once = R.apply_rehab_updates(rehab, changes)
    first, second = once.orderBy("id").collect()
    assert first[:6] == (1, "a", Decimal(30), Decimal(0), "", 3) and first.last_changed.month == 3
    assert second[:7] == (2, "b", Decimal(5), None, None, 0, None)
    again = R.apply_rehab_updates(once.select("id", "property_id", *R.RESTATED), changes)
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))


@pytest.mark.parametrize("scope,estimate,listed", [
    ("Underwriting: $1,234.50, Calculation: $nan", "1234.50", False),
    ("Underwriting: $1,234.50, Calculation: $nan", "1234.51", False),
    ("Underwriting: $1,234.50, Calculation: $nan", "1234.52", True),
    ("Underwriting: $-80.00, Calculation: $nan", None, False),
    ("Underwriting: $80.00, Calculation: $nan\n", None, False),
    ("new roof", "80.00", True),
    ("", None, False),
    (None, "80.00", False),
])
def test_scope_audit_compares_printed_and_stored_amounts(spark, scope, estimate, listed):
    row = (1, "a", estimate and Decimal(estimate), None, scope)
    assert (R.scope_audit(spark.createDataFrame([row], REHAB)).count() == 1) == listed
