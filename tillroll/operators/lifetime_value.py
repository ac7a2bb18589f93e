"""What each customer can be expected to spend in the next year.

A customer is described by recency, age, number of baskets and spend as of a
day.  The model is a Poisson regression with log link, fitted by maximum likelihood on
customers as they were a year earlier and what they spent since, as a multiple of
their yearly spend until then.  That multiple is near one for every steady customer, so
an account that outspends all others doesn't bend the curve.  Such a
fit gives the total spend of its own customers exactly, so the sum over a steady
clientele stays in proportion even where single forecasts are rough.

To test it, a second model is fitted a further year back and its forecast for the past year
is put beside what was spent.  It sees no row of that year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import purchase_day
from tillroll.functions.money import MONEY, as_double
from tillroll.plans.storage import stored

YEAR = 365
# Days that a new customer's history counts as at least, so that one basket isn't taken for a daily habit.
LEAST_AGE = 90
_FEATURES = ["log_spend", "log_baskets", "absence"]


def daily_spend(fact: DataFrame) -> DataFrame:
    """Kept spend and baskets per customer and purchase day; undated lines are left out."""
    kept = F.coalesce(F.sum("total_price_after_discount_tax_return_check"), F.lit(0)).cast(MONEY)
    days = fact.withColumn("day", purchase_day("date")).where("day IS NOT NULL")
    return days.groupBy("customer_id", "day", "transaction_id").agg(kept.alias("spend"))


def histories(baskets: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer with a basket up to ``as_of``: recency, age, number of baskets and spend."""
    day = F.lit(as_of)
    return (
        baskets.where(F.col("day") <= day)
        .groupBy("customer_id")
        .agg(
            F.datediff(day, F.max("day")).alias("recency_days"),
            F.datediff(day, F.min("day")).alias("age_days"),
            F.count_distinct("transaction_id").alias("frequency"),
            as_double(F.sum("spend").cast(MONEY)).alias("monetary"),
        )
    )


def _features(history: DataFrame) -> DataFrame:
    years = F.greatest(F.col("age_days"), F.lit(LEAST_AGE)) / YEAR
    return history.withColumns(
        {
            "log_spend": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0)) / years),
            "log_baskets": F.log1p(F.col("frequency") / years),
            "absence": F.least(F.col("recency_days") / YEAR, F.lit(1.0)),
        }
    )


def _spent(baskets: DataFrame, after: dt.date) -> DataFrame:
    """Spend of each customer in the year after a day."""
    year = baskets.where((F.col("day") > F.lit(after)) & (F.col("day") <= F.lit(after + dt.timedelta(YEAR))))
    return year.groupBy("customer_id").agg(as_double(F.sum("spend").cast(MONEY)).alias("spent"))


def expected_spend(baskets: DataFrame, history: DataFrame, learn_at: dt.date, name: str) -> DataFrame:
    """Add to ``history`` the spend expected in the following year, learned from the year after ``learn_at``.

    Without earlier customers, or if they spent nothing, the yearly spend so far is expected to go on.
    """
    known = _features(histories(baskets, learn_at)).join(_spent(baskets, learn_at), "customer_id", "left")
    known = known.withColumn("spent", F.greatest(F.coalesce("spent", F.lit(0.0)), F.lit(0.0)))
    so_far: Column = F.greatest(F.expm1("log_spend"), F.lit(1.0))
    known = known.select(*_FEATURES, "spent", so_far.alias("so_far"), (F.col("spent") / so_far).alias("multiple"))
    known = stored(known, "histories")
    customers, total = known.agg(F.count("*"), F.sum("spent")).first()
    rows = _features(history)
    if customers <= len(_FEATURES) + 1 or not total:
        return rows.withColumn(name, F.expm1("log_spend")).drop(*_FEATURES)
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="multiple", weightCol="so_far", regParam=1e-3, maxIter=50, predictionCol=name
    )
    found = model.fit(assembler.transform(known)).transform(assembler.transform(rows))
    # A forecast far outside what was learned is held to ten times the spend so far.
    return found.withColumn(name, F.least(F.col(name), F.lit(10.0)) * so_far).drop("features", *_FEATURES)


def customer_lifetime_value(fact: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """One row per customer: history as of a day, expected spend in the next year, and the same test for the last one.

    past_year_expected is null for customers who first bought in the past year.
    Customers with equal histories get equal forecasts.
    """
    baskets = stored(daily_spend(fact).where(F.col("day") <= F.lit(as_of)), "daily-spend")
    year_ago = as_of - dt.timedelta(YEAR)
    now = expected_spend(baskets, histories(baskets, as_of), year_ago, "expected_spend")
    then = expected_spend(baskets, histories(baskets, year_ago), year_ago - dt.timedelta(YEAR), "past_year_expected")
    actual = _spent(baskets, year_ago).withColumnRenamed("spent", "past_year_actual")
    return (
        now.join(then.select("customer_id", "past_year_expected"), "customer_id", "left")
        .join(actual, "customer_id", "left")
        .select(
            "customer_id",
            "recency_days",
            "age_days",
            "frequency",
            "monetary",
            "expected_spend",
            "past_year_expected",
            F.coalesce("past_year_actual", F.lit(0.0)).alias("past_year_actual"),
        )
    )
