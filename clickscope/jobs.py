"""Entry points: each report as a function of ``(spark, dataset_path)``.

A dataset path is a folder holding the six clickstream tables
(``website_sessions``, ``website_pageviews``, ``web_orders``, ``order_items``,
``order_item_refunds``, ``products``), each as ``<name>.parquet``.  Every job
reads the tables it needs with their declared schemas and returns the lazy
result; jobs that also write tables put them under ``output_root(spark)``.
Parameters keep the values the shop's analysts used; call the functions in
``clickscope.plans`` directly to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.plans import approx, commerce, drivers, experiments, exports, funnels, journeys, landing_test, loading, mart, models, pages, reconciliation, relational, traffic, visitors
from clickscope.plans.outputs import job_folder, latest_version, publish, write_table
from clickscope.sources.tables import Clickstream
from clickscope.streaming import jobs as live


def _t(spark: SparkSession, path: str) -> Clickstream:
    return Clickstream.load(spark, path)


# traffic and conversion

def conversion_by_ad_content(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return traffic.conversion_by_ad_content(t.sessions, t.orders)


def traffic_sources(spark: SparkSession, path: str) -> DataFrame:
    return traffic.traffic_sources(_t(spark, path).sessions)


def channel_catalog(spark: SparkSession, path: str) -> DataFrame:
    return traffic.channel_catalog(_t(spark, path).sessions)


def segment_conversion(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return traffic.segment_conversion(t.sessions, t.orders)


def conversion_by_device(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return traffic.conversion_by_device(t.sessions, t.orders)


def weekly_sessions(spark: SparkSession, path: str) -> DataFrame:
    return traffic.weekly_sessions(_t(spark, path).sessions)


def weekly_sessions_by_device(spark: SparkSession, path: str) -> DataFrame:
    return traffic.weekly_sessions_by_device(_t(spark, path).sessions)


def weekly_conversion_by_source(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return traffic.weekly_conversion_by_source(t.sessions, t.orders)


def monthly_source_conversion(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return traffic.monthly_source_conversion(t.sessions, t.orders)


def monthly_conversion(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return traffic.monthly_conversion(t.sessions, t.orders)


def monthly_by_campaign(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return traffic.monthly_by_campaign(t.sessions, t.orders)


def monthly_by_device(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return traffic.monthly_by_device(t.sessions, t.orders)


def monthly_channel_mix(spark: SparkSession, path: str) -> DataFrame:
    return traffic.monthly_channel_mix(_t(spark, path).sessions)


def conversion_by_channel_device(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return traffic.conversion_by_channel_device(t.sessions, t.orders)


def repeat_visitor_conversion(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return traffic.repeat_visitor_conversion(t.sessions, t.orders)


def visitor_order_history(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return traffic.visitor_order_history(t.sessions, t.orders)


# pages and landings

def top_pages(spark: SparkSession, path: str) -> DataFrame:
    return pages.top_pages(_t(spark, path).pageviews)


def first_pageview_per_session(spark: SparkSession, path: str) -> DataFrame:
    return pages.first_pageview_per_session(_t(spark, path).pageviews)


def page_session_reach(spark: SparkSession, path: str) -> DataFrame:
    return pages.page_session_reach(_t(spark, path).pageviews)


def top_entry_pages(spark: SparkSession, path: str) -> DataFrame:
    return pages.top_entry_pages(_t(spark, path).pageviews)


def landing_bounce_rate(spark: SparkSession, path: str) -> DataFrame:
    return pages.landing_bounce_rate(_t(spark, path).pageviews)


def variant_launch(spark: SparkSession, path: str) -> DataFrame:
    return pages.variant_launch(_t(spark, path).pageviews)


def session_summary(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return pages.session_summary(t.sessions, t.pageviews)


def weekly_landing_trend(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return pages.weekly_landing_trend(pages.session_summary(t.sessions, t.pageviews, count_views=False))


def page_exit_counts(spark: SparkSession, path: str) -> DataFrame:
    return pages.page_exit_counts(_t(spark, path).pageviews)


def funnel_by_landing_page(spark: SparkSession, path: str) -> DataFrame:
    return pages.funnel_by_landing_page(_t(spark, path).pageviews)


# experiments

def experiment_cohort(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return experiments.experiment_cohort(t.sessions, t.pageviews)


def session_landing_page(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return experiments.session_landing_page(t.sessions, t.pageviews)


def bounced_sessions(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return experiments.bounced_sessions(t.sessions, t.pageviews)


def landing_test_bounce(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return experiments.landing_test_bounce(t.sessions, t.pageviews)


def cohort_orders(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return experiments.cohort_orders(t.sessions, t.pageviews, t.orders)


def landing_test_conversion(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return experiments.landing_test_conversion(t.sessions, t.pageviews, t.orders)


def landing_test_report(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return experiments.landing_test_report(t.sessions, t.pageviews, t.orders)


def landing_test_significance(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return experiments.landing_test_significance(t.sessions, t.pageviews, t.orders)


def last_control_session(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return experiments.last_control_session(t.sessions, t.pageviews)


def sessions_since_test(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return experiments.sessions_since_test(t.sessions, t.pageviews)


def incremental_orders(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return experiments.incremental_orders(t.sessions, t.pageviews, t.orders)


def billing_test_conversion(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return experiments.billing_test_conversion(t.pageviews, t.orders)


# funnel

def funnel_session_flags(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return funnels.funnel_session_flags(t.sessions, t.pageviews)


def funnel_clickthrough(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return funnels.funnel_clickthrough(funnels.funnel_session_flags(t.sessions, t.pageviews))


# orders, products and refunds

def monthly_profit(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return commerce.monthly_profit(t.orders, t.refunds)


def product_monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return commerce.product_monthly_sales(t.order_items, t.refunds, t.products)


def cross_sell_pairs(spark: SparkSession, path: str) -> DataFrame:
    return commerce.cross_sell_pairs(_t(spark, path).order_items)


def product_launch_cross_sell(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return commerce.product_launch_cross_sell(t.products, t.order_items)


def refund_latency_by_product(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return commerce.refund_latency_by_product(t.order_items, t.refunds)


# visitors and the feed as a whole

def visitor_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return visitors.visitor_cohort_retention(t.sessions, t.orders)


def acquisition_channel_value(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return visitors.acquisition_channel_value(t.sessions, t.orders, t.refunds)


def time_to_first_order(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return visitors.time_to_first_order(t.sessions, t.orders)


def landing_test_revenue(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return landing_test.landing_test_revenue(t.sessions, t.pageviews, t.orders)


def landing_test_monitor(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return landing_test.landing_test_monitor(t.sessions, t.pageviews, t.orders)


def conversion_change_drivers(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return drivers.conversion_change_drivers(t.sessions, t.orders)


def refund_reserve(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return drivers.refund_reserve(t.order_items, t.refunds)


# written tables

def written_table(spark: SparkSession, path: str, job: str, name: str = "") -> DataFrame:
    """Read back what the last complete run of ``job`` on this dataset published.

    ``job`` is ``session_order_facts``, ``session_page_facts`` or ``monthly_board_report``; or it is
    ``orphan_orders_audit`` with the name ``orders``, or ``load_clickstream`` with a name such as
    ``clean/web_orders``.  ``clean_session_mart`` is the cleaned session table, ``abandoned_checkouts``
    the mailing list, and ``feed_reconciliation`` the failing records.
    """
    found = latest_version(spark, job_folder(spark, job, path))
    if found is None:
        raise LookupError(f"{job} has published nothing for {path}")
    return spark.read.parquet(f"{found}/{name}".rstrip("/"))


def feed_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return publish(spark, job_folder(spark, "feed_reconciliation", path), lambda out: reconciliation.feed_reconciliation(t.sessions, t.pageviews, t.orders, t.order_items, t.refunds, out))


def abandoned_checkouts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    found = visitors.abandoned_checkouts(t.sessions, t.pageviews, t.orders)
    return publish(spark, job_folder(spark, "abandoned_checkouts", path), lambda out: write_table(found, out))


def clean_session_mart(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    clean = mart.clean_sessions(t.sessions, t.pageviews, t.orders)
    publish(spark, job_folder(spark, "clean_session_mart", path), lambda out: write_table(clean, out))
    return mart.channel_landing_results(written_table(spark, path, "clean_session_mart"))


def orphan_orders_audit(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return publish(spark, job_folder(spark, "orphan_orders_audit", path), lambda out: exports.orphan_orders_audit_table(t.sessions, t.orders, out))


def hourly_weekday_sessions(spark: SparkSession, path: str) -> DataFrame:
    return traffic.hourly_weekday_sessions(_t(spark, path).sessions)


def days_to_repeat_session(spark: SparkSession, path: str) -> DataFrame:
    return traffic.days_to_repeat_session(_t(spark, path).sessions)


def repeat_visit_channels(spark: SparkSession, path: str) -> DataFrame:
    return traffic.repeat_visit_channels(_t(spark, path).sessions)


def session_order_facts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return publish(spark, job_folder(spark, "session_order_facts", path), lambda out: exports.session_order_facts_table(t.sessions, t.orders, out))


def session_page_facts(spark: SparkSession, path: str) -> DataFrame:
    return publish(spark, job_folder(spark, "session_page_facts", path), lambda out: exports.session_page_facts_table(_t(spark, path).pageviews, out))


def monthly_board_report(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return publish(spark, job_folder(spark, "monthly_board_report", path), lambda out: exports.monthly_board_report_table(t.sessions, t.orders, out))


def daily_metrics_export(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return exports.daily_metrics_export(t.sessions, t.orders, t.refunds, job_folder(spark, "daily_metrics_export", path))


# loading

def load_clickstream(spark: SparkSession, path: str) -> DataFrame:
    return publish(spark, job_folder(spark, "load_clickstream", path), lambda out: loading.load_clickstream(spark, path, out))


def incremental_clickstream_load(spark: SparkSession, path: str) -> DataFrame:
    return loading.incremental_clickstream_load(spark, path, job_folder(spark, "incremental_clickstream_load", path))


# streams

def _stream_run(spark: SparkSession, job: str, path: str) -> live.StreamRun:
    base = job_folder(spark, job, path)
    return live.StreamRun(output=f"{base}/result", checkpoint=f"{base}/checkpoint")


def streaming_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    return live.streaming_daily_revenue(spark, path, _stream_run(spark, "streaming_daily_revenue", path))


def streaming_hourly_channel_sessions(spark: SparkSession, path: str) -> DataFrame:
    return live.streaming_hourly_channel_sessions(spark, path, _stream_run(spark, "streaming_hourly_channel_sessions", path))


def streaming_session_activity(spark: SparkSession, path: str) -> DataFrame:
    return live.streaming_session_activity(spark, path, _stream_run(spark, "streaming_session_activity", path))


def streaming_funnel_progress(spark: SparkSession, path: str) -> DataFrame:
    return live.streaming_funnel_progress(spark, path, _stream_run(spark, "streaming_funnel_progress", path))


def streaming_landing_conversion(spark: SparkSession, path: str) -> DataFrame:
    return live.streaming_landing_conversion(spark, path, _stream_run(spark, "streaming_landing_conversion", path))


def streaming_watermarked_hourly_views(spark: SparkSession, path: str) -> DataFrame:
    return live.streaming_watermarked_hourly_views(spark, path, _stream_run(spark, "streaming_watermarked_hourly_views", path))


# journeys

def page_next_transitions(spark: SparkSession, path: str) -> DataFrame:
    return journeys.page_next_transitions(_t(spark, path).pageviews)


def inactivity_session_split(spark: SparkSession, path: str) -> DataFrame:
    return journeys.inactivity_session_split(_t(spark, path).pageviews)


def checkout_absorption_probability(spark: SparkSession, path: str) -> DataFrame:
    return journeys.checkout_absorption_probability(_t(spark, path).pageviews)


def page_transition_rank(spark: SparkSession, path: str) -> DataFrame:
    return journeys.page_transition_rank(_t(spark, path).pageviews)


# approximate

def approx_daily_visitors(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_daily_visitors(_t(spark, path).sessions)


def approx_distinct_sessions_per_url(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_distinct_sessions_per_url(_t(spark, path).pageviews)


def approx_session_duration_quantiles(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return approx.approx_session_duration_quantiles(t.sessions, t.pageviews)


def approx_top_pages(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_top_pages(_t(spark, path).pageviews)


# models

def conversion_propensity_model(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return models.conversion_propensity_model(t.sessions, t.pageviews, t.orders)


def weekly_sessions_forecast(spark: SparkSession, path: str) -> DataFrame:
    return models.weekly_sessions_forecast(_t(spark, path).sessions)


def channel_attribution_model(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return models.channel_attribution_model(t.sessions, t.orders)


# relational building blocks

def scan_sessions(spark: SparkSession, path: str) -> DataFrame:
    return relational.scan(_t(spark, path).sessions)


def scan_pageviews(spark: SparkSession, path: str) -> DataFrame:
    return relational.scan(_t(spark, path).pageviews)


def scan_orders(spark: SparkSession, path: str) -> DataFrame:
    return relational.scan(_t(spark, path).orders)


def scan_products(spark: SparkSession, path: str) -> DataFrame:
    return relational.scan(_t(spark, path).products)


def scan_order_items(spark: SparkSession, path: str) -> DataFrame:
    return relational.scan(_t(spark, path).order_items)


def scan_order_item_refunds(spark: SparkSession, path: str) -> DataFrame:
    return relational.scan(_t(spark, path).refunds)


def staged_result(spark: SparkSession, path: str) -> DataFrame:
    return relational.staged_first_pageviews(spark, _t(spark, path).pageviews)


def project_alias(spark: SparkSession, path: str) -> DataFrame:
    return relational.project_alias(_t(spark, path).sessions)


def filter_segment(spark: SparkSession, path: str) -> DataFrame:
    return relational.filter_segment(_t(spark, path).sessions)


def filter_time_window(spark: SparkSession, path: str) -> DataFrame:
    return relational.filter_time_window(_t(spark, path).sessions)


def filter_id_range(spark: SparkSession, path: str) -> DataFrame:
    return relational.filter_id_range(_t(spark, path).pageviews)


def filter_in_list(spark: SparkSession, path: str) -> DataFrame:
    return relational.filter_in_list(_t(spark, path).pageviews)


def filter_null(spark: SparkSession, path: str) -> DataFrame:
    return relational.filter_null(_t(spark, path).sessions)


def case_when(spark: SparkSession, path: str) -> DataFrame:
    return relational.case_when(_t(spark, path).orders)


def derived_table(spark: SparkSession, path: str) -> DataFrame:
    return relational.derived_table(_t(spark, path).pageviews)


def join_left(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return relational.join_left(t.sessions, t.orders)


def join_inner_filtered(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return relational.join_inner_filtered(t.sessions, t.pageviews)


def join_left_null_rejected(spark: SparkSession, path: str) -> DataFrame:
    return relational.join_left_null_rejected(_t(spark, path).pageviews)


def distinct_rows(spark: SparkSession, path: str) -> DataFrame:
    return relational.distinct_rows(_t(spark, path).sessions)


def group_count(spark: SparkSession, path: str) -> DataFrame:
    return relational.group_count(_t(spark, path).pageviews)


def count_distinct(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return relational.count_distinct(t.sessions, t.orders)


def conditional_count_distinct(spark: SparkSession, path: str) -> DataFrame:
    return relational.conditional_count_distinct(_t(spark, path).sessions)


def min_max(spark: SparkSession, path: str) -> DataFrame:
    return relational.min_max(_t(spark, path).pageviews)


def having(spark: SparkSession, path: str) -> DataFrame:
    return relational.having(_t(spark, path).pageviews)


def order_by(spark: SparkSession, path: str) -> DataFrame:
    return relational.order_by(_t(spark, path).sessions)


def calendar_parts(spark: SparkSession, path: str) -> DataFrame:
    return relational.calendar_parts(_t(spark, path).sessions)


def ratio_percent(spark: SparkSession, path: str) -> DataFrame:
    return relational.ratio_percent(_t(spark, path).sessions)
