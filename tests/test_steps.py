"""Single-step jobs: the CSV scan against plain Python, round trips against SQL."""

from collections import Counter

import pytest

from routelake.plans import steps
from tests import brute
from tests.oracle import assert_same_bag


def test_csv_scan_brute_force(spark, sf001):
    got = Counter((r.path, r.record_no, tuple(r.fields)) for r in steps.csv_scan(spark, sf001).collect())
    want = Counter()
    for p, _, recs in brute.sources(brute.landing_rows(sf001), zips=False):
        for i, f in enumerate(recs):
            want[(p, i, tuple(None if v in brute.TOKENS else v for v in f))] += 1
    assert got == want


@pytest.mark.parametrize("name", ["join_origin", "parquet_sink", "external_table", "table_scan"])
def test_steps_match_sql(spark, sf001, name):
    assert_same_bag(getattr(steps, name)(spark, sf001), getattr(steps, name.upper() + "_SQL"), sf001)
