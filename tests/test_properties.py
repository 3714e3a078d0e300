"""Properties over random small fact sets, checked against plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from compare import rows_of
from helpers import base_sources, fact
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martlet.operators import reports
from martlet.plans.layout import SNOWFLAKE, STAR, Layout

# The customer's region name in the hand-built model; customer 4 has no row.
CUSTOMER_REGION = {1: "North", 2: "South", 3: "North"}

amounts = st.one_of(st.none(), st.decimals(min_value=0, max_value=99999, places=2, allow_nan=False))
sales = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 3), amounts, st.integers(1, 3)), max_size=30
)


def brute_force_by_region(rows) -> dict[str, tuple]:
    total, count, amounted = defaultdict(Decimal), defaultdict(int), defaultdict(int)
    for customer, _, amount, copies in rows:
        region = CUSTOMER_REGION.get(customer)
        if region is None:
            continue
        count[region] += copies
        if amount is not None:
            total[region] += amount * copies
            amounted[region] += copies
    return {
        region: (
            float(total[region]) if amounted[region] else None,
            count[region],
            float(total[region]) / amounted[region] if amounted[region] else None,
        )
        for region in count
    }


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=sales)
def test_region_totals_equal_a_brute_force_sum_on_both_layouts(spark, rows):
    facts = []
    for i, (customer, product, amount, copies) in enumerate(rows):
        facts += [fact(i + 1, 1, product, customer, 1, 1, "1.00", "0.000", amount)] * copies
    sources = base_sources(spark, facts)
    want = brute_force_by_region(rows)
    for kind in (STAR, SNOWFLAKE):
        got = {r[0]: tuple(r[1:]) for r in rows_of(reports.sales_by_region(Layout.from_sources(kind, sources)))}
        assert got.keys() == want.keys(), kind
        for region, (total, count, mean) in want.items():
            got_total, got_count, got_mean = got[region]
            assert (got_total, got_count) == (total, count), (kind, region)
            assert (got_mean is None) == (mean is None)
            if mean is not None:
                assert abs(got_mean - mean) <= 1e-9 * max(1.0, abs(mean))
