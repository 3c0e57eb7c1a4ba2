"""Skew-split sequences, Markov iterations and sketches against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import pandas as pd
from pyspark.sql import functions as F

from clickscope.operators.graph import absorption_probability, page_rank
from clickscope.operators.sequences import gap_runs, next_in_group
from clickscope.plans.journeys import view_transitions

from .conftest import data_dir, duck


def _views(seed: int = 7) -> pd.DataFrame:
    rng = random.Random(seed)
    rows, pvid = [], 0
    # One hot group holding most rows, plus many small ones and a few single-row groups.
    for sid, n in [(1, 400)] + [(s, rng.randint(1, 6)) for s in range(2, 60)]:
        t = 1_000_000
        for _ in range(n):
            pvid += rng.randint(1, 3)
            t += rng.choice([5, 60, 600, 1800, 1801, 4000, 90000])
            rows.append((sid, pvid, f"/p{rng.randint(0, 5)}", pd.Timestamp(t, unit="s")))
    rng.shuffle(rows)
    return pd.DataFrame(rows, columns=["sid", "pvid", "url", "ts"])


def test_next_in_group_equals_a_plain_window(spark):
    pdf = _views()
    df = spark.createDataFrame(pdf[["sid", "pvid", "url"]])
    for width in (1, 7, 50, 10_000):
        got = next_in_group(df, "sid", ["pvid"], "url", F.floor(F.col("pvid") / width), "exit").toPandas()
        srt = pdf.sort_values(["sid", "pvid"])
        nxt = srt.groupby("sid")["url"].shift(-1).fillna("exit")
        want = sorted(zip(srt["sid"], srt["url"], nxt))
        assert sorted(zip(got["sid"], got["from_value"], got["to_value"])) == want


def test_transitions_shuffle_every_view_once(spark):
    views = spark.createDataFrame([(1, 7, "/a"), (1, 7, "/a"), (2, 7, "/b"), (3, 8, "/a")], "website_pageview_id bigint, website_session_id bigint, pageview_url string")
    found = view_transitions(views, "exit")
    assert sorted(found.collect()) == [(7, "/a", "/b"), (7, "/b", "exit"), (8, "/a", "exit")]
    plan = re.sub(r"#\d+L?", "", found._jdf.queryExecution().executedPlan().toString())
    assert set(re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)) == {"website_session_id, _b", "website_session_id"}


def test_gap_runs_equals_a_sequential_scan(spark):
    pdf = _views(11)
    df = spark.createDataFrame(pdf[["sid", "pvid", "ts"]]).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    expected = {}
    for sid, g in pdf.sort_values(["ts", "pvid"]).groupby("sid"):
        secs = (g["ts"].astype("int64") // 10**9).tolist()
        runs, cur, longest = 1, 1, 1
        for a, b in zip(secs, secs[1:]):
            if b - a > 1800:
                runs, cur = runs + 1, 1
            else:
                cur += 1
            longest = max(longest, cur)
        expected[sid] = (len(secs), runs, longest)
    for bucket in (60, 3600, 86400 * 30):
        got = {r.sid: (r.rows, r.runs, r.longest_run) for r in gap_runs(df, "sid", "ts", "pvid", 1800, bucket).collect()}
        assert got == expected


def _chain(spark):
    edges = [("a", "b", 3), ("a", "exit", 1), ("b", "a", 1), ("b", "goal", 2), ("b", "c", 1), ("c", "c", 1), ("c", "exit", 1), ("goal", "a", 5)]
    return spark.createDataFrame(edges, "src string, dst string, weight long")


def test_absorption_matches_a_linear_solve(spark):
    got = {r.node: r.x for r in absorption_probability(_chain(spark), "goal").collect()}
    # h(a) = 3/4 h(b); h(b) = 1/4 h(a) + 2/4 + 1/4 h(c); h(c) = 1/2 h(c)  =>  h(c) = 0
    hb = 0.5 / (1 - 0.25 * 0.75)
    assert abs(got["b"] - hb) < 1e-10 and abs(got["a"] - 0.75 * hb) < 1e-10
    assert got["goal"] == 1.0 and got["exit"] == 0.0 and abs(got["c"]) < 1e-12


def test_page_rank_matches_power_iteration(spark):
    edges = _chain(spark).where(F.col("dst") != "exit")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("goal",), ("lonely",)], "node string")
    got = {r.node: r.x for r in page_rank(edges, nodes).collect()}
    names = sorted(got)
    ix = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for r in edges.collect():
        w[ix[r.src], ix[r.dst]] += r.weight
    g = np.array([0.85 * row / row.sum() + 0.15 / len(names) if row.sum() else np.full(len(names), 1 / len(names)) for row in w])
    x = np.full(len(names), 1 / len(names))
    for _ in range(3000):
        x = x @ g
    assert max(abs(got[n] - x[ix[n]]) for n in names) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_approximate_counts_stay_within_bounds(spark):
    from clickscope import jobs

    path = f"{data_dir()}/sf0.01"
    con = duck(path)
    exact = {r[0]: (r[1], r[2]) for r in con.execute(
        "SELECT CAST(created_at AS DATE), COUNT(DISTINCT user_id), COUNT(DISTINCT website_session_id) FROM website_sessions GROUP BY 1"
    ).fetchall()}
    got = {r.day: (r.visitors, r.sessions) for r in jobs.approx_daily_visitors(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d][i] - exact[d][i]) <= 0.02 * exact[d][i] for d in exact for i in (0, 1))
    exact = {r[0]: (r[1], r[2]) for r in con.execute(
        "SELECT pageview_url, COUNT(DISTINCT website_session_id), COUNT(DISTINCT website_pageview_id) FROM website_pageviews GROUP BY 1"
    ).fetchall()}
    got = {r.pageview_url: (r.sessions, r.views) for r in jobs.approx_distinct_sessions_per_url(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[u][0] - exact[u][0]) <= 0.02 * exact[u][0] and got[u][1] == exact[u][1] for u in exact)
    top = jobs.approx_top_pages(spark, path).collect()
    n = con.execute("SELECT COUNT(DISTINCT website_pageview_id) FROM website_pageviews").fetchall()[0][0]
    views = dict(con.execute("SELECT pageview_url, COUNT(DISTINCT website_pageview_id) FROM website_pageviews GROUP BY 1").fetchall())
    tenth = sorted(views.values(), reverse=True)[9]
    assert [r.rank for r in top] == list(range(1, 11))
    assert all(abs(r.views - views[r.pageview_url]) <= 0.001 * n and views[r.pageview_url] >= tenth - 0.002 * n for r in top)


def test_duration_quantiles_have_ranks_within_one_percent(spark):
    from clickscope import jobs

    path = f"{data_dir()}/sf0.01"
    durations = duck(path).execute(
        """SELECT s.device_type, epoch(MAX(p.created_at)) - epoch(MIN(p.created_at)) AS d
           FROM website_pageviews p JOIN (SELECT DISTINCT website_session_id, device_type FROM website_sessions) s
             USING (website_session_id) GROUP BY p.website_session_id, s.device_type"""
    ).fetchall()
    by_device: dict = {}
    for dev, d in durations:
        by_device.setdefault(dev, []).append(d)
    for r in jobs.approx_session_duration_quantiles(spark, path).collect():
        vals = sorted(by_device[r.device_type])
        assert r.sessions == len(vals)
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def _rarely_seen_nodes(spark):
    """Two common pages, and 40 that were opened once or twice, some of them one after the other."""
    edges = [("a", "goal", 9), ("a", "b", 1), ("b", "exit", 9), ("b", "a", 1), ("r0", "r0", 1)]
    for i in range(40):
        edges += [("ab"[i % 2] if i % 3 else f"r{(i + 1) % 40}", f"r{i}", 1), (f"r{i}", ["a", "b", f"r{(i + 7) % 40}"][i % 3], 1), (f"r{i}", "exit", 20)]
    return spark.createDataFrame(edges, "src string, dst string, weight long")


def test_ranks_are_the_same_when_rare_nodes_are_substituted(spark):
    whole, condensed = ({r.node: r.x for r in page_rank(_rarely_seen_nodes(spark), damping=0.1, few_nodes=n).collect()} for n in (1000, 0))
    assert len(whole) == 44 and condensed == pytest.approx(whole, abs=1e-11)
    # A tree condenses to nothing, so that no step of iteration changes anything.
    tree = spark.createDataFrame([(f"t{i // 3}", f"t{i}", 1) for i in range(1, 27)], "src string, dst string, weight long")
    assert page_rank(tree, few_nodes=0, steps_per_job=1, max_iter=1).count() == 27


def test_absorption_is_the_same_when_rare_nodes_are_substituted(spark):
    whole, condensed = ({r.node: r.x for r in absorption_probability(_rarely_seen_nodes(spark), "goal", few_nodes=n).collect()} for n in (1000, 0))
    assert len(whole) == 44 and condensed == pytest.approx(whole, abs=1e-11) and 0.3 < whole["a"] < 0.5
