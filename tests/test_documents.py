"""Tests for the report and dashboard JSON files as downstream consumers read them."""

import json
from datetime import UTC, datetime

import pytest

from broadsheet.jobs.dashboard import publish_dashboard
from broadsheet.jobs.trend_report import publish_report, read_report
from broadsheet.sources.articles import read_articles
from broadsheet.sources.snapshots import read_live_snapshots
from tests.support import make_articles_df, article, at

NOON = datetime(2026, 3, 9, 12, tzinfo=UTC)


@pytest.fixture
def articles(spark, tmp_path):
    rows = [
        article("Banjir banjir di kota", at(hours=10), source="B"),
        article("Kota", at(hours=9), source="A"),
    ]
    return make_articles_df(
        spark, tmp_path / "data", [*rows, article(None, at(hours=10), source="B")]
    )


def test_report_is_one_nested_document_with_history_file_per_run(articles, tmp_path):
    reports_dir = tmp_path / "reports"
    publish_report(articles.limit(1), str(reports_dir), "First", NOON.replace(hour=11))
    assert publish_report(articles, str(reports_dir), "Nasional", NOON) == {
        "api": 0,
        "rss": 3,
        "all": 3,
    }

    assert json.loads((reports_dir / "latest.json").read_text()) == {
        "timestamp": "2026-03-09T12:00:00.000000",
        "topic": "Nasional",
        "analyses": {
            "top_words": [{"word": "banjir", "count": 2}, {"word": "kota", "count": 2}],
            "source_distribution": [
                {"source": "B", "article_count": 2, "pct": 66.67},
                {"source": "A", "article_count": 1, "pct": 33.33},
            ],
            "volume_by_hour": [
                {"hour": 9, "article_count": 1},
                {"hour": 10, "article_count": 2},
            ],
        },
    }
    history_files = sorted((reports_dir / "history").glob("report_20260309_*.json"))
    assert [json.loads(path.read_text())["topic"] for path in history_files] == [
        "First",
        "Nasional",
    ]


def test_empty_archive_produces_no_report(spark, empty_dir, tmp_path):
    assert publish_report(read_articles(spark, empty_dir), str(tmp_path))["all"] == 0
    assert not list(tmp_path.iterdir())


def build_and_read_dashboard(spark, folder):
    snapshots = read_live_snapshots(spark, str(folder))
    publish_dashboard(
        read_report(spark, str(folder)), snapshots, f"{folder}/dashboard.json", NOON
    )
    return json.loads((folder / "dashboard.json").read_text())


def test_dashboard_preserves_all_article_fields(spark, articles, tmp_path):
    publish_report(articles, str(tmp_path), run_time=NOON.replace(hour=11))
    api = {"timestamp": "5", "tags": [1], "image": None}
    rss = {"timestamp": "5"}
    undated = {"title": "x"}
    (tmp_path / "live_api.json").write_text(json.dumps([undated, api], indent=2))
    (tmp_path / "live_rss.json").write_text(json.dumps({"articles": [rss]}))
    dashboard = build_and_read_dashboard(spark, tmp_path)
    assert dashboard["recent_news"] == [api, rss, undated]
    assert (dashboard["analysis_time"], len(dashboard["trending_words"])) == (
        "2026-03-09T11:00:00.000000",
        2,
    )


@pytest.mark.parametrize("content", [None, "", '{"analyses": {"top_w'])
def test_missing_or_malformed_inputs_produce_empty_panels(spark, tmp_path, content):
    for name in ["latest.json", "live_api.json"] if content is not None else []:
        (tmp_path / name).write_text(content)
    panels = {"trending_words": [], "source_distribution": [], "recent_news": []}
    assert (
        build_and_read_dashboard(spark, tmp_path)
        == {"timestamp": "2026-03-09T12:00:00.000000", "analysis_time": "N/A"} | panels
    )
