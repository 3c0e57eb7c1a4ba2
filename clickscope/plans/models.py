"""Models fitted on the clickstream: conversion propensity, weekly forecasts, channel attribution.

* ``conversion_propensity_model`` fits an L2-regularised logistic regression
  by Newton steps, whose gradients and curvature are summed across the cluster.
* ``weekly_sessions_forecast`` fits Holt's linear-trend smoothing per
  channel.  A channel's history is one row per week, so each group handed to
  pandas is bounded by the calendar, not by traffic.
* ``channel_attribution_model`` is a first-order Markov attribution: visitor
  journeys become a channel transition graph, and each channel is credited
  with the share of conversions lost when it is removed from the graph.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.calendar import day_number, week_start
from clickscope.functions.cleaning import clean_channel
from clickscope.operators.facts import SID, distinct_by_key, orders_per_session, session_views
from clickscope.operators.graph import absorption_probability
from clickscope.operators.sequences import next_in_group
from clickscope.plans.outputs import ensure_checkpoint_dir

# The pandas functions below run on executors; shipping them by value means
# executors need only pandas and numpy, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CATEGORICAL = ["utm_source", "utm_campaign", "device_type", "landing_page"]


def propensity_frame(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per distinct session: label (ordered or not), traffic attributes, landing page, repeat flag."""
    base = distinct_by_key(sessions, SID, ["utm_source", "utm_campaign", "device_type", "is_repeat_session"])
    landing = session_views(pageviews, count_views=False).select(SID, "landing_page")
    ordered = orders_per_session(orders).select(SID, F.lit(1).cast("bigint").alias("label"))
    return (
        base.join(landing, SID, "left")
        .join(ordered, SID, "left")
        .select(SID, *CATEGORICAL, F.col("is_repeat_session").cast("double").alias("is_repeat_session"),
                F.coalesce("label", F.lit(0).cast("bigint")).alias("label"))
    )


def _alike(combos: DataFrame, column: str) -> DataFrame:
    """For each value of ``column``: the group it belongs to (``group``) and its ``sessions``.

    Values are in one group if they have the same weights in every combination of the other columns.
    Two sums of 64-bit hashes stand for those weights and name the group, so neither a value with very
    many combinations nor a group with very many values comes together in one task.
    """
    rest = [c for c in combos.columns if c != column]
    prints = [F.sum(F.xxhash64(F.lit(seed), *rest).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return combos.groupBy(column).agg(F.concat_ws(":", *prints).alias("group"), F.sum("weight").alias("sessions"))


def look_up(rows: DataFrame, values: DataFrame, column: str, result: str, common: float) -> DataFrame:
    """``rows`` with ``result`` of their ``column``'s value in place of ``column``; ``values`` has every value once.

    A join would send all sessions with one value to one task.  Values with at least ``common``
    ``sessions`` therefore go to all tasks, and their rows take part in the join for the other values
    under keys of their own: a value begins with ``=`` or is empty.
    """
    usual, rare = values.where(F.col("sessions") >= common), values.where(F.col("sessions") < common)
    found = rows.join(F.broadcast(usual.select(column, result)), column, "left")
    if not rare.isEmpty():
        key = F.when(F.col(result).isNull(), F.col(column)).otherwise(F.concat(F.lit("+"), F.col(SID).cast("string")))
        rare = rare.select(F.col(column).alias("_key"), F.col(result).alias("_rare"))
        found = found.withColumn("_key", key).drop(column).join(rare, "_key", "left").withColumn(result, F.coalesce(result, "_rare"))
    return found.drop(column, "_key", "_rare")


def _newton(combos: DataFrame, columns: dict[str, dict[str, tuple[int, float]]], l2: float, tol: float, max_steps: int) -> np.ndarray:
    """Weights (the repeat flag's and the intercept last) that minimise mean log-loss + ``l2`` x squared weights.

    ``columns`` has the place and the indicator's size for each value of each column.  A pass over
    ``combos`` returns the loss, its gradient and its curvature as sums by place, so the driver
    solves a system with one unknown for each value and holds no rows.
    """
    size = sum(map(len, columns.values())) + 2
    ridge = np.full(size, 2 * l2)
    ridge[-1] = 0.0
    total = combos.agg(F.sum("weight")).first()[0]

    def measure(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                features = [np.array([known[v] for v in batch[c]]).T for c, known in columns.items()]
                places = np.stack([*(x[0] for x in features), np.full(len(batch), size - 2), np.full(len(batch), size - 1)]).astype(np.int64)
                values = np.stack([*(x[1] for x in features), batch["is_repeat_session"], np.ones(len(batch))])
                weight, label = batch["weight"].to_numpy() / total, batch["label"].to_numpy()
                margin = (at[places] * values).sum(axis=0)
                chance = 1 / (1 + np.exp(-margin))
                loss = weight @ (np.logaddexp(0, margin) - label * margin)
                slope = values * (weight * (chance - label))
                bend = values[:, None] * values[None] * (weight * chance * (1 - chance))
                cell = np.concatenate([[-1], places.ravel(), (size + places[:, None] * size + places[None]).ravel()])
                cell, inverse = np.unique(cell, return_inverse=True)
                yield pd.DataFrame({"cell": cell, "value": np.bincount(inverse, np.concatenate([[loss], slope.ravel(), bend.ravel()]))})

        found = combos.mapInPandas(sums, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
        flat = np.zeros(1 + size + size * size)
        flat[found["cell"].to_numpy() + 1] = found["value"]
        curvature = flat[size + 1 :].reshape(size, size) + np.diag(ridge)
        return flat[0] + ridge @ at**2 / 2, flat[1 : size + 1] + ridge * at, curvature

    at = np.zeros(size)
    loss, slope, curvature = measure(at)
    step = np.linalg.solve(curvature, slope)
    for _ in range(max_steps):
        if np.abs(slope).max() < tol:
            return at
        new_loss, new_slope, new_curvature = measure(at - step)
        if new_loss > loss + 1e-12:  # too far: the loss is convex, so a shorter step lowers it
            step = step / 2
            continue
        at, loss, slope, curvature = at - step, new_loss, new_slope, new_curvature
        step = np.linalg.solve(curvature, slope)
    raise RuntimeError(f"the propensity model has not converged after {max_steps} steps")


def conversion_propensity_model(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    l2: float = 0.005,
    tol: float = 1e-11,
    max_steps: int = 200,
) -> DataFrame:
    """Fit ``P(order | source, campaign, device, landing page, repeat)`` and score every session.

    Each categorical value, NULL and the empty string included, gets its own indicator.  The
    objective is mean log-loss + ``l2`` x (sum of squared weights, intercept excluded).  The fit ends
    when no entry of the gradient exceeds ``tol``; not getting there within ``max_steps`` is an error.
    If all sessions have one label, that label is certain.

    Sessions with equal features and label add identical loss terms, so the fit reads the distinct
    combinations, weighted by their sessions.  Values that have equal weights in every combination
    of the other columns, such as landing pages with a click id that one visit used, have equal
    weights at the optimum, too.  A group of ``k`` of them is therefore fitted as one indicator of
    size ``1 / sqrt(k)``, which leaves the optimum as it is and the model small.
    """
    ensure_checkpoint_dir(sessions.sparkSession)
    frame = propensity_frame(sessions, pageviews, orders)
    frame = frame.withColumns({c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in CATEGORICAL})
    combos = frame.groupBy(*CATEGORICAL, "is_repeat_session", "label").agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint()
    labels = [r[0] for r in combos.select("label").distinct().collect()]
    if len(labels) < 2:
        return frame.select(SID, "label", F.col("label").cast("double").alias("probability"))
    groups, columns, place = {}, {}, 0
    for c in reversed(CATEGORICAL):  # landing pages first: they have the most values
        groups[c] = _alike(combos, c).checkpoint()
        rest = [x for x in combos.columns if x not in (c, "weight")]
        combos = combos.join(groups[c], c).groupBy(*rest, F.col("group").alias(c)).agg(F.sum("weight").alias("weight")).checkpoint()
        members = groups[c].groupBy("group").count().collect()
        columns[c] = {group: (place + i, n**-0.5) for i, (group, n) in enumerate(members)}
        place += len(members)
    weights = _newton(combos, columns, l2, tol, max_steps)
    margin = F.lit(float(weights[-1])) + F.lit(float(weights[-2])) * F.col("is_repeat_session")
    common = combos.agg(F.sum("weight")).first()[0] / 1000  # so at most 1000 values are common
    for c in CATEGORICAL:  # landing pages last: only they have many rare values
        fitted = sessions.sparkSession.createDataFrame([(g, float(weights[i] * x)) for g, (i, x) in columns[c].items()], f"group string, {c}_weight double")
        frame = look_up(frame, groups[c].join(F.broadcast(fitted), "group"), c, f"{c}_weight", common)
        margin = margin + F.col(f"{c}_weight")
    return frame.select(SID, "label", (1 / (1 + F.exp(-margin))).alias("probability"))


# ------------------------------------------------------------------ forecast

FORECAST_SCHEMA = "channel string, week_start date, weeks_ahead int, forecast_sessions double"


def weekly_channel_history(sessions: DataFrame) -> DataFrame:
    """Distinct paid sessions per Sunday-start week and channel (``source / campaign``, case and outer blanks aside).

    ``last_week`` is the last week in which any channel, paid or not, has a session.
    """
    paid = distinct_by_key(sessions, SID, ["created_at", "utm_source", "utm_campaign"], F.col("utm_source").isNotNull())
    label = F.concat_ws(" / ", F.lower(F.trim("utm_source")), F.coalesce(F.lower(F.trim("utm_campaign")), F.lit("(none)")))
    weekly = paid.groupBy(label.alias("channel"), week_start("created_at").alias("week_start")).agg(
        F.count(F.lit(1)).cast("double").alias("sessions")
    )
    return weekly.crossJoin(sessions.agg(week_start(F.max("created_at")).alias("last_week")))


def _holt(y: np.ndarray, alpha: float, beta: float) -> tuple[float, float, float]:
    level, trend, sse = y[0], (y[1] - y[0]) if len(y) > 1 else 0.0, 0.0
    for v in y[1:]:
        pred = level + trend
        sse += (v - pred) ** 2
        new_level = alpha * v + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return level, trend, sse


def _forecast_channel(horizon: int):
    grid = [i / 10 for i in range(1, 10)]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start")
        weeks = pd.date_range(pdf["week_start"].min(), pdf["last_week"].iloc[0], freq="7D")
        y = pdf.set_index(pd.to_datetime(pdf["week_start"]))["sessions"].reindex(weeks, fill_value=0.0).to_numpy()
        best = min(((a, b) for a in grid for b in grid), key=lambda ab: _holt(y, *ab)[2])
        level, trend, _ = _holt(y, *best)
        last = weeks[-1]
        return pd.DataFrame(
            {
                "channel": pdf["channel"].iloc[0],
                "week_start": [(last + pd.Timedelta(days=7 * h)).date() for h in range(1, horizon + 1)],
                "weeks_ahead": list(range(1, horizon + 1)),
                "forecast_sessions": [max(0.0, level + h * trend) for h in range(1, horizon + 1)],
            }
        )

    return fit


def weekly_sessions_forecast(sessions: DataFrame, horizon: int = 4) -> DataFrame:
    """Paid sessions per channel in the ``horizon`` weeks after the data's last week, from Holt's linear-trend smoothing.

    Weeks without sessions, from a channel's first week to the data's last, count as zero; smoothing
    constants are chosen per channel by one-step-ahead squared error.
    """
    history = weekly_channel_history(sessions)
    return history.groupBy("channel").applyInPandas(_forecast_channel(horizon), FORECAST_SCHEMA)


# --------------------------------------------------------------- attribution

START, CONVERSION, NULL_END = "(start)", "(conversion)", "(null)"


def journey_edges(sessions: DataFrame, orders: DataFrame, days_per_bucket: int = 30) -> DataFrame:
    """Weighted channel transitions ``(src, dst, weight)`` of visitor journeys.

    A visitor's sessions, in time order, form paths that end at a session
    with an order (to ``(conversion)``) or at the visitor's last session (to
    ``(null)``); the next session after a conversion starts a new path.  The
    pairing is skew-split by ``days_per_bucket`` so a visitor with very many
    sessions spreads over tasks.
    """
    per = orders_per_session(orders).select(SID, (F.col("orders") > 0).alias("converted"))
    s = distinct_by_key(sessions, SID, ["user_id", "created_at", "utm_source", "http_referer"])
    s = s.join(per, SID, "left").select(
        "user_id", "created_at", SID,
        F.struct(clean_channel().alias("ch"), F.coalesce("converted", F.lit(False)).alias("conv")).alias("step"),
    )
    day = F.floor(day_number("created_at") / days_per_bucket)
    pairs = next_in_group(s, "user_id", ["created_at", SID], "step", day)
    last = s.groupBy("user_id").agg(F.max_by("step", F.struct("created_at", SID)).alias("from_value"))
    first = s.groupBy("user_id").agg(F.min_by("step", F.struct("created_at", SID)).alias("to_value"))
    f, t = F.col("from_value"), F.col("to_value")
    inner = pairs.select(
        F.explode(
            F.when(
                f.conv,
                F.array(F.struct(f.ch.alias("src"), F.lit(CONVERSION).alias("dst")), F.struct(F.lit(START).alias("src"), t.ch.alias("dst"))),
            ).otherwise(F.array(F.struct(f.ch.alias("src"), t.ch.alias("dst"))))
        ).alias("e")
    ).select("e.*")
    ends = last.select(f.ch.alias("src"), F.when(f.conv, F.lit(CONVERSION)).otherwise(F.lit(NULL_END)).alias("dst"))
    starts = first.select(F.lit(START).alias("src"), t.ch.alias("dst"))
    return inner.unionByName(ends).unionByName(starts).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def removal_scenarios(edges: DataFrame, channels: Sequence[str]) -> DataFrame:
    """The graph once as is (scenario ``''``) and once per channel with that channel removed.

    Removing a channel sends every transition into it to ``(null)``.
    """
    names = [""] + list(channels)
    rows = edges.select("src", "dst", "weight", F.explode(F.array(*[F.lit(c) for c in names])).alias("scenario"))
    rows = rows.where(F.col("src") != F.col("scenario"))
    return rows.select(
        "scenario", "src", F.when(F.col("dst") == F.col("scenario"), F.lit(NULL_END)).otherwise(F.col("dst")).alias("dst"), "weight"
    )


def channel_attribution_model(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Markov removal-effect attribution of orders and revenue to channels.

    ``removal_effect`` is the share of conversion probability lost without
    the channel; ``share`` normalises the effects to 1 and splits the known
    sessions' orders and revenue.
    """
    edges = journey_edges(sessions, orders).cache()
    # Channel names: one per traffic source, so the list is small.
    channels = sorted(r["src"] for r in edges.select("src").distinct().collect() if r["src"] != START)
    h = absorption_probability(removal_scenarios(edges, channels), CONVERSION, keys=["scenario"])
    p_start = h.where(F.col("node") == START).select("scenario", F.col("x").alias("p"))
    base = p_start.where(F.col("scenario") == "").select(F.col("p").alias("p_base"))
    effects = p_start.where(F.col("scenario") != "").crossJoin(base).select(
        F.col("scenario").alias("channel"),
        F.when(F.col("p_base") > 0, 1 - F.col("p") / F.col("p_base")).otherwise(0.0).alias("removal_effect"),
    )
    per = orders_per_session(orders)
    known = per.join(distinct_by_key(sessions, SID, ()), SID, "left_semi").agg(
        F.sum("orders").alias("orders"), F.sum("revenue_usd").cast("double").alias("revenue")
    )
    total_effect = effects.agg(F.sum("removal_effect").alias("total"))
    share = F.when(F.col("total") > 0, F.col("removal_effect") / F.col("total")).otherwise(0.0)
    return (
        effects.crossJoin(total_effect)
        .crossJoin(known)
        .select(
            "channel",
            "removal_effect",
            share.alias("share"),
            (share * F.col("orders")).alias("attributed_orders"),
            (share * F.col("revenue")).alias("attributed_revenue_usd"),
        )
        .orderBy(F.desc("share"), "channel")
    )
