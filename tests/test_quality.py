import pytest

from ledgerline.plans.quality import run_warehouse_quality_audit
from ledgerline.plans.warehouse_sql import WAREHOUSE_QUALITY_AUDIT_SQL
from oracle import assert_frame_matches, duck


@pytest.mark.parametrize("tables", ["sf001", "sf_odd"])
def test_counts_equal_plain_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = run_warehouse_quality_audit(spark, folder)
    assert found.count() == 12
    assert_frame_matches(found, duck(folder, WAREHOUSE_QUALITY_AUDIT_SQL))
