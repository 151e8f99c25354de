"""Physical plans keep the work in the JVM, prune columns and combine before shuffles."""

from __future__ import annotations

import re

from tallyspark.plans import countfiles, numbers, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_stays_in_the_jvm_with_partial_aggregation(spark, sf001):
    plan = _plan(words.word_count(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_top_word_takes_ordered_rows_without_a_full_sort(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(words.top_word(spark, sf001))


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(words.conversation_top_words(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_search_terms_are_broadcast_into_a_semi_join_before_counting(spark, sf001):
    plan = _plan(words.batch_word_search(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert plan.index("partial_count") < plan.index("LeftSemi")


def test_number_queries_prune_to_the_text_column(spark, sf001):
    assert "ReadSchema: struct<text:string>" in _plan(numbers.number_value_frequency(spark, sf001))
    assert "ReadSchema: struct<line:string>" in _plan(countfiles.weighted_totals(spark, sf001))


def test_word_pairs_are_shuffled_as_one_string(spark, sf001):
    assert re.search(r"Exchange hashpartitioning\(\w+#\d+, \d+\)", _plan(words.word_pair_counts(spark, sf001)))


def test_distinct_count_is_two_distributed_aggregates(spark, sf001):
    plan = _plan(words.count_distinct_tokens(spark, sf001))
    assert plan.count("HashAggregate") >= 4


def test_dates_and_hours_are_utc_whatever_the_session_time_zone(spark, sf001):
    from tallyspark.plans import files

    expected_days = sorted(words.word_count_by_day(spark, sf001).select("day").distinct().collect(), key=str)
    expected_late = sorted(files.late_word_files(spark, sf001).collect(), key=str)
    expected_hours = sorted(words.word_count_by_hour(spark, sf001).select("hour").distinct().collect(), key=str)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        days = words.word_count_by_day(spark, sf001).select("day").distinct().collect()
        assert sorted(days, key=str) == expected_days
        assert sorted(files.late_word_files(spark, sf001).collect(), key=str) == expected_late
        hours = words.word_count_by_hour(spark, sf001).select("hour").distinct().collect()
        assert sorted(hours, key=str) == expected_hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
