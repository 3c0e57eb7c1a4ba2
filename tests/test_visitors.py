"""Hand-made rows for the reports on visitors, the landing test's value, and the feed's agreement with itself."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from clickscope import jobs
from clickscope.plans import drivers, landing_test, mart, reconciliation, visitors
from clickscope.streaming import jobs as live

from .conftest import data_dir, duck, frame, rows_of, sql_rows, ts
from .test_rules import O, P, S, order, sess, view

L, R = "order_items", "order_item_refunds"


def line(lid, oid, product=1, primary=1, price="49.99", cogs="19.99"):
    return (lid, ts("2012-04-01 10:30:00"), oid, product, primary, Decimal(price), Decimal(cogs))


def refund(rid, lid, oid, amount="49.99", created="2012-04-09 00:00:00"):
    return (rid, ts(created), lid, oid, Decimal(amount))


def test_every_check_names_its_failing_record(spark, scratch):
    sessions = frame(spark, S, [sess(1, user=1), sess(2, user=77), sess(3)])
    thanks = "/thank-you-for-your-order"
    views = frame(spark, P, [view(1, 1, thanks + "?gclid=1"), view(2, 2, thanks), view(3, 3, thanks), view(4, 9, "/Thank-you-for-your-order"), view(5, 4, thanks), view(5, 4, thanks)])
    orders = frame(spark, O, [order(10, 1), order(10, 1), order(11, 2), order(12, 9), order(13, 4)])
    lines = frame(spark, L, [line(1, 10), line(2, 11, product=3), line(3, 12, price="40.00"), line(4, 99)])
    refunds = frame(spark, R, [refund(1, 1, 10), refund(2, 2, 11, "30.00"), refund(3, 2, 11, "20.00"), refund(4, 3, 11, "1.00"), refund(4, 3, 11, "1.00"), refund(5, 88, 10)])
    report = reconciliation.feed_reconciliation(sessions, views, orders, lines, refunds, scratch + "/failed")
    found = {r.check_name: (r.checked, r.failed) for r in report.collect()}
    failing = {(r.check_name, r.record_id) for r in spark.read.parquet(scratch + "/failed").collect()}
    expected = {
        ("order_lines", 12), ("order_lines", 13), ("order_primary", 11), ("order_primary", 13), ("order_thank_you", 12),
        ("order_visitor", 11), ("thank_you_order", 3), ("line_order", 4), ("line_refund", 2), ("refund_line", 4), ("refund_line", 5),
    }
    assert failing == expected
    assert found == {"order_lines": (4, 2), "order_primary": (4, 2), "order_thank_you": (4, 1), "order_visitor": (2, 1), "thank_you_order": (4, 1), "line_order": (4, 1), "line_refund": (4, 1), "refund_line": (5, 2)}


def test_reconciliation_of_empty_tables_reports_every_check(spark, scratch):
    report = reconciliation.feed_reconciliation(*(frame(spark, t, []) for t in (S, P, O, L, R)), scratch + "/failed")
    assert sorted(map(tuple, report.collect())) == [(x, 0, 0) for x in reconciliation.CHECKS]


def test_checkouts_without_a_later_order(spark):
    at = "2012-05-01 12:00:{:02d}".format
    sessions = frame(spark, S, [sess(1, user=1), sess(2, user=1), sess(3, user=2), sess(4, user=3), sess(5, user=4), sess(5, user=4)])
    views = frame(spark, P, [
        view(1, 1, "/cart", at(9)), view(2, 2, "/BILLING-2/?gclid=x", at(20)), view(3, 2, "/shipping", at(20)), view(4, 2, "/home", at(30)),
        view(5, 3, "/cart", at(10)), view(6, 4, "/cart", at(10)), view(7, 5, "/products", at(1)), view(8, 99, "/cart", at(1)),
    ])
    # Visitor 1 ordered before the last view, visitor 2 in the same second, visitor 3 through an unknown session.
    orders = frame(spark, O, [(20, ts(at(19)), 1, 1, 1, 1, Decimal("1.00"), Decimal("1.00"))] * 2 + [(21, ts(at(10)), 3, 2, 1, 1, Decimal("1.00"), Decimal("1.00"))])
    found = visitors.abandoned_checkouts(sessions, views, orders)
    assert rows_of(found) == [(1, 2, "/shipping", ts(at(20)), 1), (3, 4, "/cart", ts(at(10)), 0)]


def test_cohorts_follow_visitors_through_the_months(spark):
    sessions = frame(spark, S, [sess(1, "2012-04-30 23:59:59", user=1), sess(2, "2012-05-01 00:00:00", user=1), sess(3, "2012-04-02 00:00:00", user=2), sess(4, "2013-01-01 00:00:00", user=3), sess(2, "2012-05-01 00:00:00", user=1), sess(5, "2012-05-09 00:00:00", user=1)])
    orders = frame(spark, O, [order(1, 2, "2013-02-01 00:00:00"), order(2, 5), order(3, 99)])
    april, january = dt.date(2012, 4, 1), dt.date(2013, 1, 1)
    assert rows_of(visitors.visitor_cohort_retention(sessions, orders)) == [
        (april, 0, 2, 2, 100.0, 0, Decimal("0.00")), (april, 1, 2, 1, 50.0, 2, Decimal("99.98")), (january, 0, 1, 1, 100.0, 0, Decimal("0.00")),
    ]


def test_first_session_decides_the_channel(spark):
    sessions = frame(spark, S, [
        sess(2, "2012-04-01 00:00:00", " GSearch", user=1), sess(1, "2012-04-01 00:00:01", None, user=1), sess(3, src="  ", ref=None, user=2),
        sess(4, src=None, user=3), sess(3, src="  ", ref=None, user=2),
    ])
    orders = frame(spark, O, [order(1, 1), order(1, 1), order(2, 3, price="20.00"), order(3, 99)])
    refunds = frame(spark, R, [refund(1, 1, 1, "10.00"), refund(1, 1, 1, "10.00"), refund(2, 2, 2, "20.00"), refund(3, 3, 3)])
    money = lambda *x: tuple(map(Decimal, x))
    assert rows_of(visitors.acquisition_channel_value(sessions, orders, refunds)) == [
        ("direct", 1, 1, 1, *money("20.00", "0.01", "20.00", "-19.99"), -19.99), ("organic", 1, 0, 0, *money("0.00", "0.00", "0.00", "0.00"), 0.0), ("paid_gsearch", 1, 1, 1, *money("49.99", "30.00", "10.00", "20.00"), 20.0),
    ]


def test_waiting_visitors_count_as_long_as_they_are_watched(spark):
    sessions = frame(spark, S, [sess(i, f"2012-04-{d:02d} 10:00:00", user=i) for i, d in ((1, 1), (2, 1), (3, 5), (4, 9), (5, 10))])
    orders = frame(spark, O, [order(1, 1, "2012-04-01 11:00:00"), order(2, 2, "2012-04-05 11:00:00"), order(3, 2, "2012-04-08 11:00:00")])
    # Visitors 3, 4 and 5 were watched for 5, 1 and 0 days.
    found = rows_of(visitors.time_to_first_order(sessions, orders))
    assert found == [(0, 5, 1, 20.0), (4, 2, 1, pytest.approx(60.0))]


def test_mart_cleans_and_replaces(spark):
    sessions = frame(spark, S, [sess(1, src="GSearch ", camp=" Nonbrand"), sess(2), sess(3, src=None, camp=None, ref=None), sess(4)])
    views = frame(spark, P, [view(5, 1, "/HOME/?a=1"), view(6, 1, "/cart"), view(7, 2, "/home"), view(7, 2, "/home"), view(8, 4, "/home"), view(9, 99, "/home")])
    clean = mart.clean_sessions(sessions, views, frame(spark, O, [order(1, 1), order(2, 99)]))
    assert rows_of(mart.channel_landing_results(clean)) == [("direct", None, None, 1, 0, 0, Decimal("0.00")), ("paid_gsearch", "nonbrand", "/home", 3, 2, 1, Decimal("49.99"))]
    path = f"{data_dir()}/sf0.001"
    first = rows_of(jobs.clean_session_mart(spark, path))
    table = jobs.written_table(spark, path, "clean_session_mart")
    assert rows_of(jobs.clean_session_mart(spark, path)) == first
    again = jobs.written_table(spark, path, "clean_session_mart")
    assert again.inputFiles() != table.inputFiles() and again.count() == table.count() == again.select("website_session_id").distinct().count()


def test_landing_test_totals(spark):
    for dataset in ("sf0.01", "odd"):
        path = f"{data_dir()}/{dataset}"
        found = jobs.landing_test_revenue(spark, path)
        assert rows_of(found.drop("extra_low_usd", "extra_high_usd")) == sql_rows(duck(path), landing_test.LANDING_TEST_REVENUE_TOTALS_SQL)[1]
        again = rows_of(found.repartition(3))
        assert again == rows_of(jobs.landing_test_revenue(spark, path))
    row = found.first()
    assert row.extra_low_usd is None or row.extra_low_usd < row.extra_revenue_usd < row.extra_high_usd


def simulated_test(draw, sessions=3000, rates=(0.03, 0.04), price=50.0):
    buyers = draw.binomial(sessions, rates)
    rows = [(arm, amount, n) for arm, x in zip(landing_test.ARMS, buyers) for amount, n in ((0.0, sessions - x), (price, x // 2), (2 * price, x - x // 2))]
    return pd.DataFrame(rows, columns=["arm", "amount", "sessions"])


def test_revenue_range_covers_the_true_lead():
    draw = np.random.default_rng(3)
    ranges = [landing_test.revenue_range(simulated_test(draw), resamples=1000) for _ in range(300)]
    assert 0.91 < np.mean([low < 0.01 * 75 < high for low, high in ranges]) < 0.985
    spent = simulated_test(draw)
    low, high = landing_test.revenue_range(spent)
    variance = 0.0
    for _, arm in spent.groupby("arm"):
        values = np.repeat(arm.amount, arm.sessions)
        variance += values.var(ddof=1) / len(values)
    assert (high - low) / 2 == pytest.approx(1.96 * variance**0.5, rel=0.06)
    assert landing_test.revenue_range(spent[spent.amount == 0]) == (None, None)


def test_daily_reading_rarely_decides_equal_arms(spark):
    draw, tests, days = np.random.default_rng(5), 400, 40
    sizes = draw.binomial(200, 0.5, (tests, days))
    start = dt.date(2012, 6, 1)

    def decided(lead):
        wrong = 0
        for i in range(tests):
            counts = np.cumsum([sizes[i], draw.binomial(sizes[i], 0.05), 200 - sizes[i], draw.binomial(200 - sizes[i], 0.05 + lead)], axis=1)
            nc, xc, nv, xv = counts
            p = (xc + xv) / (nc + nv)
            v = np.maximum(p * (1 - p) * (1 / nc + 1 / nv), 1e-300)
            evidence = np.sqrt(v / (v + 1e-4)) * np.exp(1e-4 * (xv / nv - xc / nc) ** 2 / (2 * v * (v + 1e-4)))
            wrong += (evidence > 20).any()
        return wrong / tests

    assert decided(0.0) < 0.05 and decided(0.03) > 0.9
    rows = [(start + dt.timedelta(i), 50, 2, 50, 2 + 9 * (i % 2)) for i in range(8)]
    columns = "test_date date, control_sessions bigint, control_buyers bigint, variant_sessions bigint, variant_buyers bigint"
    found = landing_test.sequential_p_values(spark.createDataFrame(rows, columns)).orderBy("test_date").collect()
    assert [r.p_value for r in found] == sorted((r.p_value for r in found), reverse=True) and found[0].p_value == 1.0
    empty_arm = landing_test.sequential_p_values(spark.createDataFrame([(start, 5, 1, 0, 0)], columns)).first()
    assert (empty_arm.p_value, empty_arm.decided) == (1.0, False)


def test_monthly_effects_add_up(spark):
    path = f"{data_dir()}/sf0.01"
    effects = jobs.conversion_change_drivers(spark, path).toPandas()
    for _, rows in effects.groupby("month"):
        change = rows.orders.sum() / rows.sessions.sum() - rows.previous_orders.sum() / rows.previous_sessions.sum()
        assert rows.mix_effect_pct.sum() + rows.rate_effect_pct.sum() == pytest.approx(100 * change)


def test_old_sales_expect_no_refunds(spark):
    def sold(lid, created, price):
        return (lid, ts(created), lid, 1, 1, Decimal(price), Decimal("1.00"))

    lines = frame(spark, L, [sold(1, "2012-10-01 00:00:00", "100.00"), sold(2, "2012-11-26 00:00:00", "50.00"), sold(3, "2012-11-27 00:00:00", "50.00")])
    refunds = frame(spark, R, [refund(1, 1, 1, "20.00", "2012-10-03 00:00:00"), refund(1, 1, 1, "20.00", "2012-10-03 00:00:00"), refund(2, 2, 2, "50.00", "2012-12-01 00:00:00")])
    assert rows_of(drivers.refund_reserve(lines, refunds)) == [
        (dt.date(2012, 10, 1), Decimal("100.00"), Decimal("20.00"), 0.0), (dt.date(2012, 11, 1), Decimal("50.00"), Decimal("0.00"), 10.0),
    ]


def test_landing_conversion_resumes_and_ignores_order_of_arrival(spark, scratch):
    def deliver(table, name, rows):
        frame(spark, table, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/{table}.parquet")

    run = live.StreamRun(f"{scratch}/out", f"{scratch}/state")
    deliver(O, "a", [order(1, 1), order(2, 5)])
    deliver(P, "a", [view(20, 1, "/cart", "2012-04-02 00:00:00"), view(30, 2, "/home")])
    day1, day2 = dt.date(2012, 4, 1), dt.date(2012, 4, 2)
    price = Decimal("49.99")
    assert rows_of(live.streaming_landing_conversion(spark, scratch, run)) == [(day1, "/home", 1, 0, Decimal("0.00")), (day2, "/cart", 1, 1, price)]
    deliver(P, "b", [view(10, 1, "/Home/?x", "2012-04-01 00:00:00"), view(30, 2, "/home")])
    deliver(O, "b", [order(1, 1), order(3, 2)])
    assert rows_of(live.streaming_landing_conversion(spark, scratch, run)) == [(day1, "/home", 2, 2, 2 * price)]
