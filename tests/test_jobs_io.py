"""Jobs that write or stream: reruns, resumes, quarantine, and the fitted models."""

from __future__ import annotations

import math
import os
import shutil
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickscope import jobs
from clickscope.plans import exports, loading, models
from clickscope.plans.outputs import job_folder
from clickscope.sources.tables import Clickstream, SchemaMismatch, read_table
from clickscope.streaming import jobs as live

from .conftest import data_dir, duck, frame, rows_of, sql_rows, ts


def test_daily_export_reruns_and_resumes(spark, scratch):
    path = f"{data_dir()}/sf0.01"
    t = Clickstream.load(spark, path)
    out = f"{scratch}/daily"
    first = rows_of(exports.daily_metrics_export(t.sessions, t.orders, t.refunds, out, days_per_job=100))
    _, expected = sql_rows(duck(path), exports.DAILY_METRICS_EXPORT_SQL)
    assert first == expected
    folders = sorted(d for d in os.listdir(out) if d.startswith("day="))
    assert len(folders) == len(expected)
    # A stop before the last dates were committed: their folders are missing.
    for d in folders[-5:]:
        shutil.rmtree(f"{out}/{d}")
    stamp = os.path.getmtime(f"{out}/{folders[0]}")
    assert rows_of(exports.daily_metrics_export(t.sessions, t.orders, t.refunds, out)) == expected
    assert os.path.getmtime(f"{out}/{folders[0]}") == stamp
    assert rows_of(exports.daily_metrics_export(t.sessions, t.orders, t.refunds, out)) == expected


def test_daily_export_rewrites_dates_that_changed(spark, scratch):
    def session(key, created):
        return (key, ts(created), key, 0, "gsearch", "nonbrand", None, "desktop", None)

    def refund(key, created):
        return (key, ts(created), key, key, Decimal("5.00"))

    sessions, refunds = [session(1, "2012-04-01 10:00:00"), session(2, "2012-04-02 10:00:00")], [refund(1, "2012-04-03 00:00:00")]
    orders, out = frame(spark, "web_orders", []), f"{scratch}/daily"
    exports.daily_metrics_export(frame(spark, "website_sessions", sessions), orders, frame(spark, "order_item_refunds", refunds), out)
    kept = os.path.getmtime(f"{out}/day=2012-04-01")
    late = frame(spark, "website_sessions", [*sessions, session(3, "2012-04-02 23:00:00")]), frame(spark, "order_item_refunds", [*refunds, refund(2, "2012-04-03 09:00:00")])
    found = {str(r.day): (r.sessions, r.refunds, r.refunds_usd) for r in exports.daily_metrics_export(late[0], orders, late[1], out).collect()}
    assert found == {"2012-04-01": (1, 0, Decimal("0.00")), "2012-04-02": (2, 0, Decimal("0.00")), "2012-04-03": (0, 2, Decimal("10.00"))}
    assert os.path.getmtime(f"{out}/day=2012-04-01") == kept


def test_incremental_load_resumes_and_ignores_replays(spark, scratch):
    path = f"{data_dir()}/odd"
    raw = read_table(spark, path, "web_orders")
    applied = loading.apply_batches(spark, raw, "web_orders", scratch, max_batches=20, batches_per_job=7)
    assert len(applied) == 20
    partial = loading.merged_table(spark, scratch, "web_orders").count()
    rest = loading.apply_batches(spark, raw, "web_orders", scratch)
    assert not set(applied) & set(rest)
    merged = rows_of(loading.merged_table(spark, scratch, "web_orders"))
    assert partial < len(merged)
    loading.apply_batches(spark, raw, "web_orders", scratch, days=applied[:3])
    assert rows_of(loading.merged_table(spark, scratch, "web_orders")) == merged
    assert merged == rows_of(raw.distinct())


def test_incremental_load_applies_rows_that_arrive_late(spark, scratch):
    raw = read_table(spark, f"{data_dir()}/sf0.001", "web_orders").distinct()
    late = F.col("order_id") % 50 == 0
    days = {r[0] for r in raw.where(late).select(F.to_date("created_at")).distinct().collect()}
    loading.apply_batches(spark, raw.where(~late), "web_orders", scratch)
    assert set(loading.apply_batches(spark, raw, "web_orders", scratch)) == days
    assert rows_of(loading.merged_table(spark, scratch, "web_orders")) == rows_of(raw)
    assert loading.apply_batches(spark, raw, "web_orders", scratch) == []


def test_the_merged_table_reads_only_the_columns_in_use(spark, scratch, capsys):
    def session(key, created, source):
        return (key, ts(created), key, 0, source, "nonbrand", None, "desktop", None)

    rows = [session(1, "2012-04-01 10:00:00", "gsearch"), session(1, "2012-04-02 09:00:00", None), session(None, "2012-04-01 11:00:00", "bsearch")]
    loading.apply_batches(spark, frame(spark, "website_sessions", [*rows, rows[0]]), "website_sessions", scratch)
    merged = loading.merged_table(spark, scratch, "website_sessions")
    assert rows_of(merged) == rows_of(frame(spark, "website_sessions", rows[1:]))
    merged.agg(F.count(F.lit(1)), F.max("created_at")).explain()
    assert "ReadSchema: struct<website_session_id:bigint,created_at:timestamp_ntz>" in capsys.readouterr().out


def test_a_large_day_is_written_by_several_tasks(spark, scratch):
    raw = read_table(spark, f"{data_dir()}/sf0.01", "website_pageviews").withColumn("created_at", F.lit("2012-05-01").cast("timestamp_ntz"))
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    for size in sizes:
        spark.conf.set(size, "50k")
    try:
        loading.apply_batches(spark, raw, "website_pageviews", scratch)
    finally:
        for size in sizes:
            spark.conf.unset(size)
    files = os.listdir(f"{scratch}/website_pageviews/batches/batch_day=2012-05-01")
    assert len([f for f in files if f.endswith(".parquet")]) > 1


@pytest.fixture
def outputs(spark, scratch):
    spark.conf.set("spark.clickscope.output.dir", scratch)
    yield scratch
    spark.conf.unset("spark.clickscope.output.dir")


def test_later_runs_find_what_earlier_ones_wrote(spark, outputs):
    path = f"{data_dir()}/sf0.001"
    with pytest.raises(LookupError):
        jobs.written_table(spark, path, "session_order_facts")
    first = jobs.session_order_facts(spark, path)
    jobs.session_order_facts(spark, path + "/")
    assert len(os.listdir(f"{outputs}/session_order_facts")) == 1
    assert rows_of(first) == rows_of(jobs.written_table(spark, path, "session_order_facts"))
    report = {r.table_name: r.rows_kept for r in jobs.load_clickstream(spark, path).collect()}
    assert jobs.written_table(spark, path, "load_clickstream", "clean/web_orders").count() == report["web_orders"]


def _files(folder: str) -> dict[str, float]:
    """Every data file under a folder with its time of change."""
    return {str(f): f.stat().st_mtime for f in Path(folder).rglob("*.parquet") if f.is_file()}


@pytest.mark.parametrize("job", ["daily_metrics_export", "incremental_clickstream_load", "streaming_daily_revenue", "streaming_funnel_progress"])
def test_a_second_run_has_nothing_left_to_write(spark, outputs, job):
    path = f"{data_dir()}/sf0.001"
    first = rows_of(getattr(jobs, job)(spark, path))
    written = _files(f"{outputs}/{job}")
    assert written
    assert rows_of(getattr(jobs, job)(spark, path)) == first
    assert _files(f"{outputs}/{job}") == written


def test_an_export_that_stopped_writes_only_missing_days(spark, outputs):
    path = f"{data_dir()}/sf0.001"
    t = Clickstream.load(spark, path)
    folder = job_folder(spark, "daily_metrics_export", path)
    early = F.col("created_at") < "2012-08-01"
    exports.daily_metrics_export(t.sessions.where(early), t.orders, t.refunds.where(early), folder)
    written = _files(folder)
    days = rows_of(jobs.daily_metrics_export(spark, path).select("day"))
    assert written.items() < _files(folder).items()
    assert days == rows_of(exports.daily_metrics(t.sessions, t.orders, t.refunds).select("day"))


def test_load_quarantines_and_keeps_one_row_per_key(spark, scratch):
    path = f"{data_dir()}/odd"
    report = {r.table_name: r for r in loading.load_clickstream(spark, path, scratch).collect()}
    assert len(report) == 6
    for name, r in report.items():
        assert r.rows_read == r.rows_kept + r.repeated_rows + r.quarantined_rows
        clean = spark.read.parquet(f"{scratch}/clean/{name}")
        key = clean.columns[0]
        assert clean.count() == r.rows_kept == clean.select(key).distinct().count()
    bad = spark.read.parquet(f"{scratch}/quarantine/website_sessions")
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_load_fails_on_a_wrong_type(spark, scratch):
    src = f"{data_dir()}/sf0.001/products.parquet"
    table = pq.read_table(src)
    table = table.set_column(0, "product_id", table.column("product_id").cast("string"))
    pq.write_table(table, f"{scratch}/products.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "products")


def _split(src: str, dst_dir: str, parts: int) -> list[str]:
    """Cut one table into part files, plus one file repeating earlier rows, to feed a file stream."""
    table = pq.read_table(src)
    n = table.num_rows
    step = math.ceil(n / parts)
    pieces = [table.slice(i * step, step) for i in range(parts)]
    pieces.append(table.slice(0, min(50, n)))  # a late repeat of earlier rows
    names = []
    for i, piece in enumerate(pieces):
        name = f"part-{i:03d}.parquet"
        pq.write_table(piece, f"{dst_dir}/{name}")
        names.append(name)
    return names


@pytest.mark.parametrize(
    "table,job,sql",
    [
        ("web_orders", live.streaming_daily_revenue, live.STREAMING_DAILY_REVENUE_SQL),
        ("website_sessions", live.streaming_hourly_channel_sessions, live.STREAMING_HOURLY_CHANNEL_SESSIONS_SQL),
        ("website_pageviews", live.streaming_session_activity, live.STREAMING_SESSION_ACTIVITY_SQL),
        ("website_pageviews", live.streaming_funnel_progress, live.STREAMING_FUNNEL_PROGRESS_SQL),
    ],
)
def test_streams_resume_from_checkpoint(spark, scratch, table, job, sql):
    path = f"{data_dir()}/sf0.001"
    staged = f"{scratch}/staged"
    os.makedirs(staged)
    names = _split(f"{path}/{table}.parquet", staged, 6)
    feed = f"{scratch}/feed/{table}"
    os.makedirs(feed)
    run = live.StreamRun(output=f"{scratch}/out", checkpoint=f"{scratch}/ckpt")
    for name in names[:3]:
        os.rename(f"{staged}/{name}", f"{feed}/{name}")
    job(spark, f"{scratch}/feed", run, max_files_per_trigger=1)
    for name in names[3:]:
        os.rename(f"{staged}/{name}", f"{feed}/{name}")
    got = job(spark, f"{scratch}/feed", run, max_files_per_trigger=1)
    _, expected = sql_rows(duck(path), sql)
    assert rows_of(got) == expected
    assert rows_of(job(spark, f"{scratch}/feed", run)) == expected


def test_watermarked_views_drop_only_late_rows(spark, scratch):
    path = f"{data_dir()}/sf0.001"
    feed = f"{scratch}/feed/website_pageviews"
    os.makedirs(feed)
    table = pq.read_table(f"{path}/website_pageviews.parquet").sort_by("created_at")
    pq.write_table(table, f"{feed}/part-000.parquet")
    run = live.StreamRun(output=f"{scratch}/out", checkpoint=f"{scratch}/ckpt")
    on_time = rows_of(live.streaming_watermarked_hourly_views(spark, f"{scratch}/feed", run))
    pq.write_table(table.slice(0, 20), f"{feed}/part-001.parquet")  # rows far older than the watermark
    again = rows_of(live.streaming_watermarked_hourly_views(spark, f"{scratch}/feed", run))
    assert again == on_time
    assert sum(r[2] for r in on_time) == len(set(table["website_pageview_id"].to_pylist()))  # repeated deliveries count once
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = live.StreamRun(output=f"{scratch}/out-2", checkpoint=f"{scratch}/ckpt-2")
        assert rows_of(live.streaming_watermarked_hourly_views(spark, f"{scratch}/feed", elsewhere)) == on_time
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_propensity_model_is_at_the_regularised_optimum(spark, size):
    t = Clickstream.load(spark, f"{data_dir()}/{size}")
    # an empty campaign name is a value of its own
    sessions = t.sessions.withColumn("utm_campaign", F.when(F.col("website_session_id") % 7 == 0, "").otherwise(F.col("utm_campaign")))
    scored = models.conversion_propensity_model(sessions, t.pageviews, t.orders)
    frame = models.propensity_frame(sessions, t.pageviews, t.orders).join(scored.select("website_session_id", "probability"), "website_session_id")
    pdf = frame.toPandas()
    cols = []
    for c in models.CATEGORICAL:
        values = pdf[c].astype(object).where(pdf[c].notna(), None)
        for v in sorted(set(values), key=lambda x: (x is None, str(x))):
            cols.append((values == v) if v is not None else values.isna())
    x = np.column_stack([c.to_numpy(dtype=float) for c in cols] + [pdf["is_repeat_session"].to_numpy(dtype=float)])
    y = pdf["label"].to_numpy(dtype=float)
    p = pdf["probability"].to_numpy()
    # At the optimum the gradient vanishes: residuals are orthogonal to the intercept, and to
    # each feature up to the ridge term.  The indicators of one column sum to the intercept,
    # so many weight vectors give the same log-odds; the penalised optimum is the one of least
    # norm with the intercept left free, which least squares finds on centred columns.
    assert abs((p - y).mean()) < 1e-6
    logit = np.log(p / (1 - p))
    w, *_ = np.linalg.lstsq(x - x.mean(axis=0), logit - logit.mean(), rcond=None)
    grad = x.T @ (p - y) / len(y) + 2 * 0.005 * w
    assert np.abs(grad).max() < 1e-8
    assert set(np.unique(y)) <= {0.0, 1.0}


def test_significance_matches_the_formula(spark):
    path = f"{data_dir()}/sf0.01"
    r = jobs.landing_test_significance(spark, path).collect()[0]
    p_c, p_v = r.x_c / r.n_c, r.x_v / r.n_v
    pooled = (r.x_c + r.x_v) / (r.n_c + r.n_v)
    z = (p_v - p_c) / math.sqrt(pooled * (1 - pooled) * (1 / r.n_c + 1 / r.n_v))
    assert abs(r.z - z) < 1e-12
    assert abs(r.p_value - math.erfc(abs(z) / math.sqrt(2))) < 1e-12
    conv = {row.landing_page: row for row in jobs.landing_test_conversion(spark, path).collect()}
    assert r.n_c == conv["/home"].sessions and r.n_v == conv["/lander-1"].sessions


def test_forecast_and_attribution_cover_every_channel(spark):
    path = f"{data_dir()}/sf0.001"
    f = jobs.weekly_sessions_forecast(spark, path).toPandas()
    assert (f["forecast_sessions"] >= 0).all() and set(f["weeks_ahead"]) == {1, 2, 3, 4}
    a = jobs.channel_attribution_model(spark, path).toPandas()
    assert abs(a["share"].sum() - 1) < 1e-9
    orders = duck(path).execute(
        "SELECT COUNT(DISTINCT order_id) FROM web_orders WHERE website_session_id IN (SELECT website_session_id FROM website_sessions)"
    ).fetchall()[0][0]
    assert abs(a["attributed_orders"].sum() - orders) < 1e-6
