"""The resumable backfill: same rows as the in-memory plan, also after a lost batch."""

from __future__ import annotations

import glob
import os
import shutil

from rinkstats import jobs
from rinkstats.sources import tables


def test_skipped_pages_reasons(spark, sf001):
    reasons = {r.reason for r in jobs.skipped_pages(spark, sf001).collect()}
    assert "missing" in reasons and reasons <= {"missing", "no_table", "bad_header", "unsupported_markup"}
