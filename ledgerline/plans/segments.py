"""Customer segments: recency, frequency and spend, retention, churn risk and survey answers.

All reports here concern individual customers.  Orders are reduced to one row
per customer before they meet the customer table, and repeated loads of an
order count once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_end
from ledgerline.operators import distinct_orders, score_bounds
from ledgerline.sources import as_tables
from ledgerline.sources.store import written_once

Tables = str | Mapping[str, DataFrame]

SCORES = 4
#: Days without an order after which a customer counts as lost.
CHURN_DAYS = 365
#: Questions of the customer survey.
QUESTIONS = ("household", "income", "children", "schooling", "work", "owns_home", "vehicles", "commute")


def _individuals(t: Mapping[str, DataFrame]) -> DataFrame:
    return t["customer_account"].where("customer_type = 'I'").select("customer_id")


def _order_totals(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per customer: orders, total with tax and latest order date, each order once."""
    orders = distinct_orders(t["salesorderheader"], "customer_id", "order_date", "total_due")
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("number_of_orders"),
        F.sum("total_due").cast("decimal(29,4)").alias("total_amount"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_recency_frequency_spend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score every individual customer with an order from 1 (worst) to 4 on three counts.

    A score is the quarter of all customers that the customer's value falls
    in, counting those who are strictly worse, so equal values score alike.
    The whole table is ranked by range partitions; what comes back is the
    smallest value of each score, which the customers are compared with.
    """
    t = as_tables(spark, tables)
    latest = t["salesorderheader"].agg(F.to_date(F.max("order_date")).alias("latest"))
    customers = _order_totals(t).join(_individuals(t), "customer_id", "left_semi").crossJoin(F.broadcast(latest))
    days = F.date_diff("latest", F.to_date("last_order_date"))
    customers = written_once(customers.withColumn("days_since_last_order", days).drop("latest"))
    measures = {
        "recency_score": -F.col("days_since_last_order"),
        "frequency_score": F.col("number_of_orders"),
        "spend_score": F.col("total_amount"),
    }
    typed = {name: value.cast("decimal(29,4)") for name, value in measures.items()}
    values = customers.select(F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), v.alias("value")) for n, v in typed.items()])).alias("e"))
    bounds = score_bounds(values.select("e.*"), SCORES)

    def score(name: str) -> Column:
        reached = [F.when(typed[name] >= F.lit(bound), 1).otherwise(0) for bound in bounds.get(name, []) if bound is not None]
        return sum(reached, F.lit(1)).cast("int").alias(name)

    return customers.select(
        "customer_id",
        "last_order_date",
        "days_since_last_order",
        "number_of_orders",
        "total_amount",
        *[score(name) for name in measures],
    )


def customer_cohort_retention(spark: SparkSession, tables: Tables) -> DataFrame:
    """Share of each month's new customers who order again in each later month.

    A customer is reduced to the set of months with an order, and then to the
    cohort and month counts, of which there are few at any size.  Months in
    which nobody returns are filled in up to the latest order.
    """
    t = as_tables(spark, tables)
    months = (
        t["salesorderheader"]
        .where("order_date IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.collect_set(month_end("order_date")).alias("months"))
        .join(_individuals(t), "customer_id", "left_semi")
    )
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("order_month"))
    counts = active.groupBy("cohort_month", "order_month").agg(F.count("*").alias("n"))
    cohorts = counts.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("order_month", "n"))).alias("active"), F.max("order_month").alias("last")
    )
    # One row per cohort, so the window over all of them is small at any size.
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0)))).where("cohort_month < last")
    later = F.transform(F.sequence(F.date_add("cohort_month", 1), "last", F.expr("INTERVAL 1 MONTH")), F.last_day)
    grid = cohorts.select("cohort_month", "active", F.explode(later).alias("order_month"))
    size, returning = F.col("active")[F.col("cohort_month")], F.coalesce(F.col("active")[F.col("order_month")], F.lit(0))
    return grid.select(
        "cohort_month",
        "order_month",
        F.round(F.months_between("order_month", "cohort_month")).cast("int").alias("months_since_first"),
        size.alias("cohort_customers"),
        returning.cast("bigint").alias("returning_customers"),
        (returning / size).alias("retention_rate"),
    )


# ---------------------------------------------------------------------------
# Churn risk
# ---------------------------------------------------------------------------

#: Customers count as alike for learning when these agree to a tenth.
SIGNALS = ("recency", "orders", "history", "recency_orders")


def _signals(first: str, last: str, orders: str, at: Column) -> Column:
    """How long ago, how often and since when a customer ordered, on a log scale in tenths."""
    tenths = lambda x: F.round(F.log1p(x), 1)
    recency, count = tenths(F.date_diff(at, last)), tenths(F.col(orders))
    return F.struct(
        recency.alias("recency"),
        count.alias("orders"),
        tenths(F.date_diff(at, first)).alias("history"),
        (recency * count).alias("recency_orders"),
    )


def _learn(spark: SparkSession, examples: DataFrame) -> Column:
    """Churn probability as an expression of ``SIGNALS``, learned from ``signals`` and ``churned``.

    Customers with equal signals become one weighted example.  Signals are
    tenths on a log scale, so there are at most some ten thousand examples
    however many customers there are, and their order is fixed, which makes
    the estimate repeatable to the last digit.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    groups = examples.groupBy("signals", "churned").agg(F.count("*").cast("double").alias("weight"))
    groups = written_once(groups.select("signals.*", "churned", "weight").coalesce(1).sortWithinPartitions(*SIGNALS, "churned"))
    sizes = {r["churned"]: r["n"] for r in groups.groupBy("churned").agg(F.sum("weight").alias("n")).collect()}
    lost, kept = sizes.get(1.0, 0.0), sizes.get(0.0, 0.0)
    if not lost or not kept:
        return F.lit((lost + 1) / (lost + kept + 2))
    table = VectorAssembler(inputCols=list(SIGNALS), outputCol="features").transform(groups)
    model = LogisticRegression(labelCol="churned", weightCol="weight", regParam=1e-4, maxIter=100).fit(table)
    margin = sum((F.col(f"signals.{name}") * float(w) for name, w in zip(SIGNALS, model.coefficients)), F.lit(float(model.intercept)))
    return F.lit(1.0) / (1 + F.exp(-margin))


def customer_churn_risk(spark: SparkSession, tables: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """How likely each individual customer is to place no order in the 365 days after ``as_of``.

    By default ``as_of`` lies 365 days before the latest order, so that
    ``churned`` tells what then happened; it is NULL while that is not known.
    The estimate is learned from the year before ``as_of``: who ordered how
    often and how recently by its start, and who was lost by its end.  Orders
    after ``as_of`` play no part in it.
    """
    t = as_tables(spark, tables)
    latest = t["salesorderheader"].agg(F.max("order_date")).first()[0]
    period = dt.timedelta(days=CHURN_DAYS)
    if as_of is None:
        as_of = latest - period if latest else dt.datetime(1970, 1, 1)
    now, start, end = (F.lit(when).cast("timestamp_ntz") for when in (as_of, as_of - period, as_of + period))
    when = F.col("order_date")
    dates = t["salesorderheader"].select("customer_id", "order_date").where(when <= end).distinct()
    customers = dates.groupBy("customer_id").agg(
        F.min("order_date").alias("first"),
        F.max(F.when(when <= now, when)).alias("last"),
        F.max(F.when(when <= start, when)).alias("last_before"),
        F.count_if(when <= now).alias("orders"),
        F.count_if(when <= start).alias("orders_before"),
        F.max(when).alias("last_known"),
    )
    customers = written_once(customers.where(F.col("first") <= now).join(_individuals(t), "customer_id", "left_semi"))
    examples = customers.where("last_before IS NOT NULL").select(
        _signals("first", "last_before", "orders_before", start).alias("signals"),
        F.when(F.col("last") > start, 0.0).otherwise(1.0).alias("churned"),
    )
    risk = _learn(spark, examples)
    known = latest is not None and as_of + period <= latest
    churned = F.col("last_known") <= now if known else F.lit(None).cast("boolean")
    scored = customers.withColumn("signals", _signals("first", "last", "orders", now))
    return scored.select("customer_id", risk.alias("churn_probability"), churned.alias("churned"))


# ---------------------------------------------------------------------------
# Survey answers
# ---------------------------------------------------------------------------


def survey_answers(surveys: DataFrame) -> DataFrame:
    """``customer_id``, ``question`` and ``answer`` from the XML in ``demographics``, each once.

    Questions are the root's child elements.  Spark's own XML functions take
    text that goes on after the root for well-formed, so a strict parser
    reads the surveys, in Arrow batches.  A survey that is not well-formed
    gives nothing.
    """
    from xml.etree import ElementTree

    def read(survey: str) -> list[tuple[str, str]]:
        try:
            root = ElementTree.fromstring(survey)
        except (ElementTree.ParseError, ValueError):
            return []
        found = [(child.tag.rpartition("}")[2], "".join(child.itertext()).strip()) for child in root]
        return sorted({(question, answer) for question, answer in found if question in QUESTIONS and answer})

    def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(c, *pair) for c, survey in zip(batch["customer_id"], batch["demographics"]) for pair in read(survey)]
            yield pd.DataFrame(rows, columns=["customer_id", "question", "answer"])

    given = surveys.select("customer_id", "demographics").where("demographics IS NOT NULL")
    return given.mapInPandas(answers, "customer_id bigint, question string, answer string")


def spend_by_survey_answer(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per survey answer: customers who gave it, how many of them bought, and what they spent."""
    t = as_tables(spark, tables)
    surveys = t["individual"].join(_individuals(t), "customer_id", "left_semi")
    spent = survey_answers(surveys).join(_order_totals(t), "customer_id", "left")
    totals = spent.groupBy("question", "answer").agg(
        F.count("*").alias("customers"),
        F.count("number_of_orders").alias("buyers"),
        F.coalesce(F.sum("number_of_orders"), F.lit(0)).alias("number_of_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(29,4)").alias("total_amount"),
    )
    return totals.withColumn("amount_per_customer", F.col("total_amount").cast("double") / F.col("customers"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (used as a test oracle).
# ---------------------------------------------------------------------------

_CUSTOMER_ORDERS_SQL = """
    SELECT customer_id, COUNT(*) AS number_of_orders, CAST(SUM(total_due) AS DECIMAL(29,4)) AS total_amount,
           MAX(order_date) AS last_order_date
    FROM (SELECT DISTINCT sales_order_id, customer_id, order_date, total_due FROM salesorderheader)
    GROUP BY customer_id
"""

CUSTOMER_RECENCY_FREQUENCY_SPEND_SQL = f"""
WITH measured AS (
    SELECT o.*, date_diff('day', CAST(last_order_date AS DATE), (SELECT CAST(MAX(order_date) AS DATE) FROM salesorderheader)) AS days
    FROM ({_CUSTOMER_ORDERS_SQL}) o JOIN customer_account USING (customer_id) WHERE customer_type = 'I'
)
SELECT customer_id, last_order_date, CAST(days AS INTEGER) AS days_since_last_order, number_of_orders, total_amount,
       CAST(1 + 4 * (RANK() OVER (ORDER BY days DESC NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 4 * (RANK() OVER (ORDER BY number_of_orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 4 * (RANK() OVER (ORDER BY total_amount NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS spend_score
FROM measured
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT customer_id, last_day(CAST(order_date AS DATE)) AS m
    FROM salesorderheader JOIN customer_account USING (customer_id)
    WHERE customer_type = 'I' AND order_date IS NOT NULL
),
firsts AS (SELECT customer_id, MIN(m) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS n FROM firsts GROUP BY 1),
months AS (
    SELECT last_day(CAST(g AS DATE)) AS m
    FROM (SELECT unnest(generate_series(date_trunc('month', MIN(m)), MAX(m), INTERVAL 1 MONTH)) AS g FROM active)
)
SELECT s.cohort AS cohort_month, months.m AS order_month,
       CAST(date_diff('month', s.cohort, months.m) AS INTEGER) AS months_since_first, s.n AS cohort_customers,
       COUNT(a.customer_id) AS returning_customers, COUNT(a.customer_id) / s.n AS retention_rate
FROM sizes s JOIN months ON months.m > s.cohort
LEFT JOIN (firsts JOIN active USING (customer_id)) a ON a.cohort = s.cohort AND a.m = months.m
GROUP BY s.cohort, months.m, s.n
"""
