"""Customer segments on a few orders worked out by hand, and churn estimates on whole tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import score_bounds
from ledgerline.plans import segments
from ledgerline.sources import as_tables


def test_score_bounds_equal_a_full_sort(spark):
    rng = np.random.default_rng(4)
    values = [None if v > 55 else int(v) for v in rng.integers(0, 60, 999)]
    frame = spark.createDataFrame([("x", v) for v in values], "metric string, value bigint")
    ranked = sorted(-1 if v is None else v for v in values)
    score = {v: 1 + 4 * ranked.index(v) // len(values) for v in set(ranked)}
    want = [min(v for v, s in score.items() if s >= n) for n in (2, 3, 4)]
    assert score_bounds(frame) == {"x": want}
    same = spark.createDataFrame([("x", 7)] * 5, "metric string, value bigint")
    assert score_bounds(same) == {"x": [None, None, None]}


def test_survey_answers_need_well_formed_xml(spark):
    # Made-up surveys.
    surveys = [
        (1, '<s v="3"><income> band A </income><children>2</children><born>1990</born></s>'),
        (2, "<s><income>band A</income><income>band A</income><income>Band A</income></s>"),
        (3, "<s><income>band A</income></s> and more"),
        (4, "<s><income>band A</s>"),
        (5, "<s><income> </income><work>a &amp; b</work></s>"),
        (6, None),
        (7, ""),
    ]
    found = segments.survey_answers(spark.createDataFrame(surveys, "customer_id bigint, demographics string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, "children", "2"),
        (1, "income", "band A"),
        (2, "income", "Band A"),
        (2, "income", "band A"),
        (5, "work", "a & b"),
    ]


def test_churn_estimates_beat_the_true_share(spark, sf001):
    found = segments.customer_churn_risk(spark, sf001).toPandas()
    lost, risk = found["churned"].astype(float), found["churn_probability"]
    assert len(found) > 1000 and found["customer_id"].is_unique and risk.between(0, 1).all()
    assert ((risk - lost) ** 2).mean() < 0.95 * lost.mean() * (1 - lost.mean())


def test_later_orders_change_no_churn_estimate(spark, sf001):
    t = dict.fromkeys(("customer_account", "salesorderheader"))
    t = {name: as_tables(spark, sf001)[name] for name in t}
    as_of = dt.datetime(2022, 3, 1, 12)
    full = segments.customer_churn_risk(spark, t, as_of)
    known = {**t, "salesorderheader": t["salesorderheader"].where(F.col("order_date") <= F.lit(as_of).cast("timestamp_ntz")).repartition(3)}
    cut = segments.customer_churn_risk(spark, known, as_of)
    estimate = lambda df: {r.customer_id: r.churn_probability for r in df.collect()}
    assert estimate(full) == estimate(cut)
    assert {r.churned for r in full.select("churned").distinct().collect()} == {True, False}
    assert {r.churned for r in cut.select("churned").distinct().collect()} == {None}
