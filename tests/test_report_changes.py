"""Published changes turn the previous reports into the current ones."""

from dataclasses import replace

import pytest
from tillroll.plans import folder_queries
from tillroll.sources.tables import load_sources, read_raw


def test_nothing_changes_without_new_rows(spark, sf001):
    counts = folder_queries.publish_report_changes(spark, sf001, cutoff="2999-01-01 00:00:00 UTC").collect()
    assert all((r.added, r.removed, r.changed) == (0, 0, 0) for r in counts)
    assert sum(r.unchanged for r in counts) > 0
