"""Running totals add up exactly, without decimals for every change."""

from markbook.functions.ordered import Buckets
from markbook.operators import portfolio

CHANGES = ("legal_entity_id int, seq bigint, event_time timestamp_ntz, pnl double, quantity double, is_deleted boolean, "
           "prior_pnl double, prior_quantity double")


def test_totals_return_to_zero_and_keep_fractions(spark):
    rows = [(1, 1, None, 0.1, -0.1, False, None, None), (1, 2, None, 5e12 + 0.25, 0.7, False, None, None),
            (1, 3, None, -0.3, -0.1, False, 0.1, -0.1), (1, 4, None, 0.0, 0.7, True, 5e12 + 0.25, 0.7),
            (1, 5, None, 0.0, -0.1, True, -0.3, -0.1)]
    changes = spark.createDataFrame(rows, CHANGES)
    expected = [(1, 0.1, 0.1, 0.0, -0.1), (2, 5e12 + 0.35, 0.8, 0.7, -0.1), (3, 5e12 - 0.05, 0.8, 0.7, -0.1),
                (4, -0.3, 0.1, 0.0, -0.1), (5, 0.0, 0.0, 0.0, 0.0)]
    for buckets in (Buckets(None), Buckets(2, 1)):
        running = portfolio.portfolio_running_totals(changes, buckets)
        assert sorted(tuple(r) for r in running.select("seq", *portfolio.MEASURES).collect()) == expected
        assert "decimal" not in running._jdf.queryExecution().executedPlan().toString().lower()
