"""A left join with few matches gives what a plain one gives, and shuffles less."""

from tests.compare import as_bag
from tests.test_plans import exchange_inputs, formatted
from tillroll.operators import few_matches
from tillroll.plans import folder_queries as q


def test_equals_a_plain_left_join(spark, monkeypatch):
    rows = spark.createDataFrame([(f"T{i % 90}" if i % 7 else None, i) for i in range(200)], "id string, n int")
    few = spark.createDataFrame([("T3", "a"), ("T3", "b"), ("T8", None), (None, "c"), ("X", "d")], "id string, v string")
    want = as_bag(rows.join(few, ["id"], "left").collect())
    assert as_bag(few_matches.left_join_few(rows, few, ["id"]).collect()) == want
    # With a single word of marks, many keys share theirs.
    monkeypatch.setattr(few_matches, "MARK_WORDS", 1)
    assert as_bag(few_matches.left_join_few(rows, few, ["id"]).collect()) == want
    assert as_bag(few_matches.left_join_few(rows, few.limit(0), ["id"]).collect()) == as_bag(
        [(*r, None) for r in rows.collect()]
    )


def test_baskets_without_returns_are_not_shuffled_by_basket(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = formatted(q.priced_line_items(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    baskets = [line for line in exchange_inputs(plan) if "items#" in line]
    # Marked baskets by basket id, then all of them by customer.
    assert len(baskets) == 2 and "marks" in plan
