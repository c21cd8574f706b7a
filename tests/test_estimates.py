"""Tests that estimates stay within their stated error bounds."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from broadsheet.jobs.url_sketches import UrlSketches
from tests.support import run_expected_sql


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def archive(request):
    """Return a data directory and its articles. The data either exceeds sketch capacity or covers edge cases."""
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_expected_sql(data_dir, "articles")


def test_distinct_urls_in_date_range_are_estimated_from_stored_sketches(
    spark, tmp_path
):
    def make_daily_articles(day, start_id):
        fields = {
            "url": col("id").cast("string"),
            "fetch_timestamp": lit(f"2026-03-{day:02}T12:00:00"),
        }
        return spark.range(start_id, start_id + 60_000).withColumns(
            fields | {"source": lit("Kabar")}
        )

    for day, start_id in [(1, 0), (15, 30_000), (30, 500_000)]:
        UrlSketches(spark, str(tmp_path)).store(make_daily_articles(day, start_id))
    estimates = UrlSketches(spark, str(tmp_path)).between(
        date(2026, 3, 1), date(2026, 3, 20)
    )
    assert estimates.first().urls == pytest.approx(90_000, rel=0.04)
