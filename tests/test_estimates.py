"""Tests that sketch-based reports match exact results within their documented error bounds."""

from collections import defaultdict

import pytest

from postmood.plans import (
    latency,
    latency_sql,
    shared_sql,
    trends,
    trends_sql,
    vocabulary,
)
from tests.support import run_sql, collect_tuples


@pytest.fixture(params=["odd", "large"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.1"


def query_grouped_values(data_dir, sql):
    groups = defaultdict(list)
    for key, value in collect_tuples(run_sql(data_dir, sql)):
        groups[key].append(value)
    return groups


def assert_quantiles(estimates, probabilities, values, rank_error):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (
            probability + rank_error
        ) * len(values)
        assert sum(value <= estimate for value in values) >= (
            probability - rank_error
        ) * len(values)


def test_latency_percentiles(spark, data_dir):
    batches_sql = f"({latency_sql.BATCH_LATENCY}) WHERE batch_size IS NOT NULL"
    latencies_by_size = query_grouped_values(
        data_dir, f"SELECT batch_size, total_ms FROM {batches_sql}"
    )
    rows = collect_tuples(latency.approx_latency_percentiles(spark, data_dir))
    assert len(rows) == len(latencies_by_size)
    for size, count, *estimates, max_latency in rows:
        assert (count, max_latency) == (
            len(latencies_by_size[size]),
            max(latencies_by_size[size]),
        )
        assert_quantiles(estimates, (0.5, 0.95, 0.99), latencies_by_size[size], 0.005)


def test_sentiment_quantiles(spark, data_dir):
    scores_by_topic = query_grouped_values(
        data_dir, f"WITH {trends_sql.SCORED_POSTS_CTES} SELECT topic, score FROM posts"
    )
    rows = collect_tuples(trends.approx_sentiment_quantiles(spark, data_dir))
    assert len(rows) == len(scores_by_topic)
    for topic, count, *estimates in rows:
        assert count == len(scores_by_topic[topic])
        assert_quantiles(
            estimates, (0.05, 0.25, 0.5, 0.75, 0.95), scores_by_topic[topic], 0.01
        )


def test_distinct_terms(spark, data_dir):
    terms_by_day = query_grouped_values(
        data_dir,
        f"""WITH {shared_sql.build_tokenize_ctes("raw_posts")}, {shared_sql.TERMS_CTES}
        SELECT posted_at::DATE, term FROM docs LEFT JOIN terms USING (doc)
        WHERE posted_at IS NOT NULL""",
    )
    rows = sorted(collect_tuples(vocabulary.approx_distinct_terms(spark, data_dir)))
    assert [row[0] for row in rows] == sorted(terms_by_day)
    seen_terms = set()
    for day, token_count, daily_estimate, cumulative_estimate in rows:
        tokens = [term for term in terms_by_day[day] if term is not None]
        seen_terms.update(tokens)
        assert token_count == len(tokens)
        assert daily_estimate == pytest.approx(
            len(set(tokens)), rel=0.05, abs=2 if tokens else 0
        )
        assert cumulative_estimate == pytest.approx(
            len(seen_terms), rel=0.05, abs=2 if seen_terms else 0
        )


def test_frequent_terms(spark, data_dir):
    counts_by_category = query_grouped_values(
        data_dir,
        f"""WITH {shared_sql.VOCABULARY_CTES}
        SELECT category, {{'term': term, 'n': sum(occurrences)::BIGINT}} FROM cells
        GROUP BY category, term""",
    )
    rows = vocabulary.approx_frequent_terms(spark, data_dir).collect()
    assert {row.category for row in rows} == set(counts_by_category)
    for category, entries in counts_by_category.items():
        counts = {entry["term"]: entry["n"] for entry in entries}
        total = sum(counts.values())
        reported = {row.term: row for row in rows if row.category == category}
        assert {
            term for term, count in counts.items() if count >= 0.002 * total
        } <= set(reported)
        for term, row in reported.items():
            assert row.total_count == total and counts[term] >= 0.001 * total
            assert abs(row.estimated_count - counts[term]) <= 0.0005 * total
