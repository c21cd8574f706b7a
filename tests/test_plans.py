"""Check physical plans for performance problems that would not show up on small datasets."""

import re

import pytest

from broadsheet.catalog import all_queries

QUERIES = all_queries()

# Query name -> (columns it may read, maximum number of shuffles).
BUDGETS = {
    "title_words": ("seq title", 0),
    "title_category": ("seq title", 0),
    "snapshot_articles": ("snapshot_id channel written_at content", 0),
    "top_title_words": ("title", 1),
    "volume_by_hour": ("fetch_timestamp", 1),
    "first_arrival_articles": ("seq title url source published_at fetch_timestamp", 1),
    "headline_revisions": ("seq title url fetch_timestamp", 1),
    "approx_pickup_delay": ("source published_at fetch_timestamp", 1),
    "channel_overlap": ("url fetch_timestamp", 2),
    "url_variant_groups": ("url", 2),
    "top_title_phrases": ("title fetch_timestamp", 2),
    "feed_outages": ("fetch_id feed_id feed_name fetched_at http_status", 2),
    "api_poll_health": ("response_id provider fetched_at http_status", 3),
}


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name):
        QUERIES[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", BUDGETS)
def test_prunes_columns_and_avoids_python_udfs(plan_of, name):
    plan, (columns, max_shuffles) = plan_of(name), BUDGETS[name]
    scanned = {
        column
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for column in re.findall(r"(\w+):", schema)
    }
    assert scanned == set(columns.split())
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= max_shuffles
    assert not re.search("EvalPython|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["daily_hot_topics", "rising_words", "top_title_phrases", "trend_streaks"]
)
def test_daily_top_k_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), 20, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["topic_archive_reconciliation"])
def test_documents_are_parsed_in_a_single_plan_node(plan_of, name):
    assert len(re.findall(r"from_(?:xml|json).*", plan_of(name))) == 1


def test_topic_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [In(topic, [news-api,news-rss])]" in plan_of(
        "topic_archive_reconciliation"
    )
