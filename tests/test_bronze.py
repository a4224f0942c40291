"""Landing feeds as CSV keeps every value, and feed audits report missing feeds."""

from __future__ import annotations

import os
import tempfile


def test_audit_reports_missing_and_empty(spark):
    from bazaar.plans.runs import audit_feeds_at
    from conftest import data_dir
    root = tempfile.mkdtemp(prefix="bazaar-audit-")
    src = data_dir("sf0.001")
    os.symlink(f"{src}/bronze_orders.parquet", f"{root}/bronze_orders.parquet")
    open(f"{root}/bronze_sellers.parquet", "w").close()
    got = {r.feed_name: (r.status, r.row_count) for r in audit_feeds_at(spark, root).collect()}
    assert len(got) == 8
    assert got["orders"][0] == "ok" and got["orders"][1] > 0
    assert got["sellers"] == ("missing_or_empty", None) and got["customers"] == ("missing_or_empty", None)
