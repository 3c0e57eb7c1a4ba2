"""Hand-made rows that pin down each rule the reports follow."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickscope.functions.calendar import day_number, mysql_week, wall_seconds, year_week
from clickscope.functions.ratios import money_rate_half_up, rate_half_up
from clickscope.operators.graph import absorption_probability, page_rank
from clickscope.plans import experiments, funnels, models, pages, traffic

from .conftest import frame, rows_of, ts

S, P, O = "website_sessions", "website_pageviews", "web_orders"


def sess(sid, created="2012-04-01 10:00:00", src="gsearch", camp="nonbrand", device="desktop", ref="https://g.example", user=None, repeat=0, content="g_ad_1"):
    return (sid, ts(created), user if user is not None else sid, repeat, src, camp, content, device, ref)


def view(pvid, sid, url, created="2012-04-01 10:00:00"):
    return (pvid, ts(created), sid, url)


def order(oid, sid, created="2012-04-01 10:30:00", price="49.99"):
    from decimal import Decimal

    return (oid, ts(created), sid, sid, 1, 1, Decimal(price), Decimal("19.99"))


def test_conversion_counts_orders_per_session(spark):
    sessions = frame(spark, S, [sess(1), sess(2), sess(3), sess(1)])  # session 1 delivered twice
    orders = frame(spark, O, [order(10, 1), order(11, 1), order(11, 1), order(12, 99)])  # order 12 names no known session
    row = traffic.segment_conversion(sessions, orders, before_ts="2013-01-01").collect()[0]
    assert (row.sessions, row.orders, row.cvr_pct) == (3, 2, 66.6667)


def test_empty_segment_still_gives_one_row(spark):
    sessions = frame(spark, S, [sess(1, src="bsearch")])
    orders = frame(spark, O, [])
    rows = traffic.segment_conversion(sessions, orders).collect()
    assert [(r.utm_source, r.utm_campaign, r.sessions, r.orders, r.cvr_pct) for r in rows] == [("gsearch", "nonbrand", 0, 0, None)]


def test_rates_round_half_up_exactly(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (5, 0), (0, 7)], "n long, d long")
    got = df.select(rate_half_up("n", "d").alias("r"), rate_half_up("n", "d", 4, 100).alias("pct")).collect()
    assert [(r.r, r.pct) for r in got] == [(0.0713, 7.125), (0.3333, 33.3333), (0.6667, 66.6667), (None, None), (0.0, 0.0)]
    money = spark.createDataFrame([("0.25", 2), ("10.00", 3)], "a string, d long").select(
        money_rate_half_up(F.col("a").cast("decimal(10,2)"), "d").alias("r")
    )
    assert [r.r for r in money.collect()] == [0.125, 3.3333]


def test_sunday_weeks_and_first_date_with_data(spark):
    sessions = frame(spark, S, [sess(1, "2012-04-14 12:00:00"), sess(2, "2012-04-15 09:00:00"), sess(3, "2012-04-17 09:00:00")])
    rows = traffic.weekly_sessions(sessions, before_ts="2013-01-01").collect()
    assert [(r.year_week, r.week_start_date, r.sessions) for r in rows] == [
        (201215, dt.date(2012, 4, 14), 1),
        (201216, dt.date(2012, 4, 15), 2),
    ]


def test_week_zero_belongs_to_previous_year(spark):
    df = spark.createDataFrame([(ts("2012-12-31 10:00:00"),), (ts("2013-01-01 10:00:00"),), (ts("2013-01-06 00:00:00"),)], "t timestamp_ntz")
    got = [(r.w, r.yw) for r in df.select(mysql_week("t").alias("w"), year_week("t").alias("yw")).collect()]
    assert got == [(53, 201253), (0, 201253), (1, 201301)]


def test_reach_counts_every_page_but_entry_counts_landings(spark):
    views = frame(spark, P, [view(1, 1, "/home", "2012-06-01 10:00:00"), view(2, 1, "/cart", "2012-06-01 10:01:00")])
    reach = {r.pageview_url: r.sessions for r in pages.page_session_reach(views).collect()}
    entry = {r.landing_page: r.sessions for r in pages.top_entry_pages(views).collect()}
    assert reach == {"/home": 1, "/cart": 1}
    assert entry == {"/home": 1}


def test_landing_page_is_the_sessions_own_lowest_view(spark):
    views = frame(spark, P, [view(2, 1, "/home", "2012-06-01 10:00:00"), view(3, 2, "/lander-1", "2012-06-01 10:00:00"), view(4, 1, "/products")])
    landings = {r.website_session_id: r.landing_page for r in pages.session_page_facts(views).collect()}
    assert landings == {1: "/home", 2: "/lander-1"}


def _cohort_inputs(spark):
    sessions = frame(spark, S, [sess(1), sess(2), sess(3, src="bsearch")])
    views = frame(
        spark,
        P,
        [
            view(5, 1, "/home", "2012-06-20 10:00:00"),
            view(7, 2, "/lander-1", "2012-06-21 10:00:00"),  # the launch view, its session's only view
            view(6, 1, "/products", "2012-06-20 10:05:00"),
            view(9, 3, "/lander-1", "2012-06-22 10:00:00"),
        ],
    )
    return sessions, views


def test_launch_view_is_in_the_cohort_unless_excluded(spark):
    sessions, views = _cohort_inputs(spark)
    default = {r.website_session_id for r in experiments.experiment_cohort(sessions, views).collect()}
    strict = {r.website_session_id for r in experiments.experiment_cohort(sessions, views, include_launch=False).collect()}
    assert default == {2}
    assert strict == set()


def test_missing_variant_gives_an_empty_cohort(spark):
    sessions, views = _cohort_inputs(spark)
    assert experiments.experiment_cohort(sessions, views, variant="/lander-9").count() == 0


def test_window_landing_uses_first_view_inside_the_window(spark):
    sessions = frame(spark, S, [sess(1)])
    views = frame(spark, P, [view(1, 1, "/home", "2012-05-31 23:00:00"), view(2, 1, "/cart", "2012-06-01 00:30:00")])
    rows = pages.session_summary(sessions, views).collect()
    assert [(r.landing_page, r.pageview_count, r.min_pageview_id) for r in rows] == [("/cart", 1, 2)]


def test_bounce_scope_differs_between_reports(spark):
    sessions = frame(spark, S, [sess(1)])
    views = frame(spark, P, [view(1, 1, "/home", "2012-06-10 10:00:00"), view(2, 1, "/cart", "2012-06-20 10:00:00")])
    rate = pages.landing_bounce_rate(views).collect()[0]
    assert (rate.sessions, rate.bounced_sessions) == (1, 0)
    trend = pages.weekly_landing_trend(pages.session_summary(sessions, views, before_ts="2012-06-15")).collect()
    assert [r.bounce_rate_pct for r in trend] == [100.0]


def test_funnel_flags_ignore_order_and_earlier_steps(spark):
    sessions = frame(spark, S, [sess(1)])
    views = frame(spark, P, [view(1, 1, "/cart", "2012-08-10 10:00:00")])
    row = funnels.funnel_session_flags(sessions, views).collect()[0]
    assert (row.products_made_it, row.mrfuzzy_made_it, row.cart_made_it, row.shipping_made_it, row.billing_made_it, row.thankyou_made_it) == (0, 0, 1, 0, 0, 0)
    rates = funnels.funnel_clickthrough(funnels.funnel_session_flags(sessions, views)).collect()[0]
    assert rates.lander_click_rate == 0.0 and rates.products_click_rate is None and rates.cart_click_rate == 0.0


def test_session_seeing_both_billing_pages_counts_in_both_arms(spark):
    views = frame(spark, P, [view(1, 1, "/billing-2", "2012-09-10 10:00:00"), view(2, 1, "/billing", "2012-09-10 10:01:00")])
    orders = frame(spark, O, [order(10, 1)])
    rows = {r.billing_version_seen: (r.sessions, r.orders) for r in experiments.billing_test_conversion(views, orders).collect()}
    assert rows == {"/billing": (1, 1), "/billing-2": (1, 1)}


def test_channels_from_nulls(spark):
    sessions = frame(
        spark,
        S,
        [
            sess(1, src=None, camp=None, ref="https://s.example"),
            sess(2, src=None, camp=None, ref=None),
            sess(3, src="socialbook"),
            sess(4, src="GSearch"),
        ],
    )
    row = traffic.monthly_channel_mix(sessions).collect()[0]
    assert (row.gsearch_paid_sessions, row.bsearch_paid_sessions, row.organic_search_sessions, row.direct_type_in_sessions) == (0, 0, 1, 1)


def test_lift_arithmetic(spark):
    rates = spark.createDataFrame([(318, 406, 22972), (406, 318, 22972), (None, 406, 10)], "c long, v long, sessions long")
    rows = experiments.lift_report(rates).collect()
    assert [(r.lift, r.incremental_orders) for r in rows] == [(0.0088, 202), (-0.0088, -202), (None, None)]


def test_device_split_adds_up_and_bounces_never_exceed_sessions(spark):
    from .conftest import data_dir
    from clickscope import jobs

    path = f"{data_dir()}/sf0.01"
    dev = jobs.monthly_by_device(spark, path).collect()
    total = {(r.yr, r.mon): r.sessions for r in jobs.monthly_source_conversion(spark, path).collect()}
    assert all(r.mobile_sessions + r.desktop_sessions <= total[(r.yr, r.mon)] for r in dev)
    for r in jobs.landing_test_bounce(spark, path).collect():
        assert r.bounced_sessions <= r.sessions
    entries = sum(r.sessions for r in jobs.top_entry_pages(spark, path).collect())
    assert entries == jobs.first_pageview_per_session(spark, path).count()


def test_results_do_not_depend_on_partitioning(spark):
    from .conftest import data_dir, rows_of
    from clickscope.sources.tables import Clickstream

    t = Clickstream.load(spark, f"{data_dir()}/sf0.01")
    a = rows_of(experiments.landing_test_report(t.sessions, t.pageviews, t.orders))
    b = rows_of(experiments.landing_test_report(t.sessions.repartition(3), t.pageviews.repartition(13), t.orders.repartition(1)))
    assert a == b


def test_hourly_weekday_sessions_counts_quiet_hours_as_zero(spark):
    sessions = frame(
        spark,
        S,
        [
            sess(1, "2012-09-15 00:00:00"),  # on the lower bound: outside the strict window
            sess(2, "2012-09-16 10:15:00"),
            sess(2, "2012-09-16 10:15:00"),  # delivered twice
            sess(3, "2012-09-16 10:45:00"),
            sess(4, "2012-09-17 23:59:59"),
            sess(5, "2012-09-18 00:00:00"),  # on the upper bound
        ],
    )
    rows = traffic.hourly_weekday_sessions(sessions, "2012-09-15", "2012-09-18").collect()
    cells = {(r.weekday, r.hour_of_day): (r.days, r.sessions, r.avg_sessions) for r in rows}
    assert len(rows) == 3 * 24 and {w for w, _ in cells} == {7, 1, 2}  # Saturday, Sunday, Monday
    assert cells[(1, 10)] == (1, 2, 2.0)
    assert cells[(2, 23)] == (1, 1, 1.0)
    assert cells[(7, 0)] == (1, 0, 0.0)
    assert sum(r.sessions for r in rows) == 3


def test_hourly_weekday_sessions_averages_over_every_day_of_the_weekday(spark):
    # Two Sundays in the window, sessions on only one of them.
    sessions = frame(spark, S, [sess(1, "2012-09-16 09:00:00"), sess(2, "2012-09-16 09:30:00")])
    rows = traffic.hourly_weekday_sessions(sessions, "2012-09-15", "2012-09-24").where("weekday = 1 AND hour_of_day = 9").collect()
    assert [(r.days, r.sessions, r.avg_sessions) for r in rows] == [(2, 2, 1.0)]


def test_days_to_repeat_session_takes_each_visitors_first_two_sessions(spark):
    rows = [
        sess(1, "2012-05-01 23:00:00", user=7),
        sess(2, "2012-05-03 01:00:00", user=7),  # second: 2 calendar days after the first
        sess(3, "2012-09-30 12:00:00", user=7),  # a later one: not counted
        sess(4, "2012-06-01 08:00:00", user=8),
        sess(6, "2012-06-01 08:00:00", user=8),  # same time: the lower id comes first
        sess(5, "2012-06-09 08:00:00", user=8),
        sess(5, "2012-06-09 08:00:00", user=8),  # delivered twice
        sess(9, "2012-07-01 10:00:00", user=9),  # a single visit: not counted
        sess(10, "2012-12-01 10:00:00", user=9),  # after the cutoff
    ]
    # Brute force: sort each visitor's distinct sessions and take the first two.
    visits = {}
    for r in {(r[0], r[1], r[2]) for r in rows if r[1] < ts("2012-11-27")}:
        visits.setdefault(r[2], []).append((r[1], r[0]))
    gaps = [(v[1][0].date() - v[0][0].date()).days for v in (sorted(x) for x in visits.values()) if len(v) > 1]
    out = traffic.days_to_repeat_session(frame(spark, S, rows), before_ts="2012-11-27").collect()[0]
    assert out.repeat_visitors == len(gaps) == 2
    assert (out.min_days_first_to_second, out.max_days_first_to_second) == (min(gaps), max(gaps)) == (0, 2)
    assert out.avg_days_first_to_second == sum(gaps) / len(gaps)


def test_repeat_visit_channels_splits_each_channel_by_the_repeat_flag(spark):
    sessions = frame(
        spark,
        S,
        [
            sess(1, repeat=0),
            sess(2, repeat=1),
            sess(2, repeat=1),  # delivered twice
            sess(3, src=None, camp=None, repeat=1),  # referrer, no tracking: organic
            sess(4, src=None, camp=None, ref=None, repeat=0),  # neither: direct
            (5, ts("2012-04-01 10:00:00"), 5, None, "bsearch", "brand", None, "mobile", None),  # flag missing
            sess(6, "2012-12-01 10:00:00"),  # after the cutoff
        ],
    )
    rows = {r.channel: (r.sessions, r.new_sessions, r.repeat_sessions) for r in traffic.repeat_visit_channels(sessions).collect()}
    assert rows == {"paid_gsearch": (2, 1, 1), "organic": (1, 0, 1), "direct": (1, 1, 0), "paid_bsearch": (1, 0, 0)}


def test_markov_solvers_on_empty_and_unfinished_input(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 0.5), ("b", "c", 0.5)], "src string, dst string, weight double")
    assert absorption_probability(edges.limit(0), "c").count() == 0 and page_rank(edges.limit(0)).count() == 0
    with pytest.raises(RuntimeError):
        absorption_probability(edges, "c", max_iter=2)
    with pytest.raises(RuntimeError):
        page_rank(edges, max_iter=1)


def test_time_differences_ignore_the_session_zone(spark):
    times = spark.createDataFrame([(ts("2012-03-11T01:59:00"), ts("2012-03-11T03:01:00"))], "a timestamp_ntz, b timestamp_ntz")
    try:
        for zone in ("UTC", "America/New_York"):  # an hour that New York skips
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert times.select(wall_seconds("a", "b"), day_number("b")).first()[:] == (3720, 15410)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_forecast_continues_a_trend_after_the_last_week_of_the_data(spark):
    visits, sid = [], 0
    for week in range(12):
        for source, count in [("gsearch", 10 + 2 * week), ("bsearch", 5 if week < 4 else 0), (None, 1)]:
            for _ in range(count):
                sid += 1
                stored = " GSearch" if source == "gsearch" and sid % 5 == 0 else source
                visits.append((sid, ts("2012-04-01") + dt.timedelta(weeks=week), sid, 0, stored, "brand" if source else None, None, "mobile", None))
    found = {(r.channel, r.weeks_ahead): r for r in models.weekly_sessions_forecast(frame(spark, "website_sessions", visits), 2).collect()}
    assert set(found) == {(c, h) for c in ("gsearch / brand", "bsearch / brand") for h in (1, 2)}
    assert round(found["gsearch / brand", 2].forecast_sessions, 6) == 36 and found["gsearch / brand", 1].week_start == dt.date(2012, 6, 24)
    assert found["bsearch / brand", 1].forecast_sessions < 1 and found["bsearch / brand", 1].week_start == dt.date(2012, 6, 24)


def test_propensity_accepts_an_empty_campaign(spark):
    visits = [(i, ts("2012-05-01"), i, i % 2, "gsearch", "" if i % 3 else "brand", None, "mobile", None) for i in range(12)]
    views = [(i, ts("2012-05-01"), i, "/home") for i in range(12)]
    orders = [(i, ts("2012-05-01"), i, i, 1, 1, 5, 2) for i in range(0, 12, 4)]
    tables = (frame(spark, t, [tuple(Decimal(x) if t == "web_orders" and k > 5 else x for k, x in enumerate(r)) for r in rows]) for t, rows in (("website_sessions", visits), ("website_pageviews", views), ("web_orders", orders)))
    found = models.conversion_propensity_model(*tables).collect()
    assert len(found) == 12 and abs(sum(r.probability for r in found) - 3) < 1e-4


def test_sessions_of_a_common_value_stay_spread_over_tasks(spark):
    rows = spark.range(4000).select(F.col("id").alias("website_session_id"), F.when(F.col("id") % 100 > 0, "=/home").otherwise(F.concat(F.lit("=/p"), "id")).alias("page"))
    values = rows.groupBy("page").agg(F.count("page").alias("sessions"), F.max(F.length("page")).alias("size"))
    found = models.look_up(rows, values, "page", "size", common=100)
    assert found.columns == ["website_session_id", "size"] and found.where("size = 6").count() >= 3960 and found.where("size is null").count() == 0
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = models.look_up(rows, values, "page", "size", common=100)
        assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_attribution_of_a_hand_made_journey_set(spark):
    # gsearch converts whoever reaches it; half of the visits from bsearch go on to gsearch.
    sessions = frame(spark, S, [
        sess(1, user=1),
        sess(2, user=2, src="bsearch"), sess(3, "2012-04-02 10:00:00", user=2),
        sess(4, user=3, src="bsearch"),
    ])
    found = models.channel_attribution_model(sessions, frame(spark, O, [order(10, 1), order(11, 3)])).collect()
    # Of 2/3 conversions, none are left without gsearch and 1/3 without bsearch.
    assert [r.channel for r in found] == ["paid_gsearch", "paid_bsearch"]
    assert [r.removal_effect for r in found] == pytest.approx([1, 1 / 2])
    assert [r.attributed_orders for r in found] == pytest.approx([4 / 3, 2 / 3])


def test_attribution_merges_spellings_of_a_channel(spark):
    sessions = frame(spark, S, [sess(1, src="GSearch "), sess(2, src="gsearch"), sess(3, src="")])
    found = models.channel_attribution_model(sessions, frame(spark, O, [order(10, 1), order(11, 3)])).collect()
    assert sorted(r.channel for r in found) == ["organic", "paid_gsearch"]
