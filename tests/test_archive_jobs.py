"""Tests for the output and rerun safety of jobs that maintain stores derived from the archive."""

import re
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from broadsheet.jobs import compaction
from broadsheet.jobs.inventory import StorageStatus, check_storage, build_inventory
from broadsheet.jobs.retention import RetainedArchive
from broadsheet.schemas import ARTICLE_COLUMNS
from broadsheet.sources.archive_files import (
    export_archive_files,
    import_archive_files,
    read_archive_files,
)
from broadsheet.sources.articles import read_articles
from broadsheet.sources.tables import read_table
from broadsheet.storage.versioned import list_unused_folders
from tests.support import (
    make_articles_df,
    article,
    assert_same_rows,
    at,
    column,
    collect_dicts,
)


@pytest.fixture
def articles(spark, awkward_dir):
    return read_articles(spark, awkward_dir)


def group_by_folder(articles):
    rows_by_partition = defaultdict(list)
    for row in collect_dicts(articles):
        day_match = re.search(r"\d{4}-\d\d-\d\d", row["file_name"])
        rows_by_partition[
            row["channel"], day_match[0] if day_match else "unknown"
        ].append(row)
    return rows_by_partition


def test_json_lines_export_round_trips_and_inventory_matches_disk(
    spark, articles, tmp_path
):
    export_archive_files(articles, str(tmp_path), by_day=True)
    columns = ["channel", *ARTICLE_COLUMNS]
    assert_same_rows(
        read_archive_files(spark, str(tmp_path)).select(*columns),
        collect_dicts(articles.select(*columns)),
    )

    expected = []
    for (channel, day), rows in group_by_folder(articles).items():
        sizes = [
            path.stat().st_size
            for path in (tmp_path / channel / f"file_day={day}").glob("part-*")
        ]
        file_stats = {
            "file_count": len(sizes),
            "total_bytes": sum(sizes),
            "largest_file_bytes": max(sizes),
        }
        expected.append(
            {
                "channel": channel,
                "file_day": day,
                "record_count": len(rows),
                **file_stats,
            }
        )
    assert_same_rows(build_inventory(spark, str(tmp_path)), expected)


def test_unpartitioned_flush_files_of_one_channel_are_counted_and_imported(
    spark, tmp_path
):
    names = ["news_api_2026-03-02_10-00-00.json", "news_api_2026-03-02_10-05-00.json"]
    (tmp_path / "api").mkdir()
    (tmp_path / "api" / names[1]).write_text('{"title": "a third"}\n')
    (tmp_path / "api" / names[0]).write_text(
        '{"title": "the first"}\n{"title": "a second"}\n'
    )
    (tmp_path / "api" / "empty [1].json").touch()
    (tmp_path / "live_rss.json").write_text("[]")
    (tmp_path / "reports" / "history").mkdir(parents=True)
    (tmp_path / "reports" / "history" / "report_1.json").write_text("{}")
    base_dir = str(tmp_path)

    sizes = {"report": None, "api snapshot": None, "rss snapshot": 2}
    assert check_storage(
        spark, base_dir, f"{base_dir}/reports", base_dir
    ) == StorageStatus(["rss"], sizes, 1)
    assert [tuple(row)[:4] for row in build_inventory(spark, base_dir).collect()] == [
        ("api", "unknown", 3, 3)
    ]
    import_archive_files(spark, base_dir, f"{base_dir}/data")
    imported = (
        read_articles(spark, f"{base_dir}/data")
        .orderBy("seq")
        .select("file_name", "title")
        .collect()
    )
    assert list(map(tuple, imported)) == [
        (names[0], "the first"),
        (names[0], "a second"),
        (names[1], "a third"),
    ]


def test_incremental_import_adds_only_new_flush_files(
    spark, tmp_path, crash_before_publishing
):
    def write_flush_file(channel, minute, title):
        (tmp_path / channel).mkdir(exist_ok=True)
        (
            tmp_path / channel / f"news_{channel}_2026-03-02_10-{minute}-00.json"
        ).write_text(f'{{"title": "{title}"}}\n')

    archive_dir = str(tmp_path)
    data_dir = f"{tmp_path}/data"
    write_flush_file("api", 30, "first")
    assert [import_archive_files(spark, archive_dir, data_dir) for _ in range(2)] == [
        1,
        0,
    ]
    write_flush_file("api", 30, "not read again")
    write_flush_file("api", 10, "late")
    write_flush_file("rss", 40, "feed")
    crash_before_publishing("/rss_archive")
    with pytest.raises(OSError):
        import_archive_files(spark, archive_dir, data_dir)
    assert import_archive_files(spark, archive_dir, data_dir) == 1
    imported = (
        read_articles(spark, data_dir).select("channel", "seq", "title").collect()
    )
    assert sorted(imported) == [
        ("api", 0, "first"),
        ("api", 1, "late"),
        ("rss", 0, "feed"),
    ]


def test_compaction_preserves_records_without_increasing_file_count(
    articles, tmp_path, either_scale
):
    compaction.compact(articles.limit(5), str(tmp_path))
    table = compaction.compact(articles, str(tmp_path), records_per_file=4)
    assert_same_rows(table.read().select(*articles.columns), collect_dicts(articles))

    expected = []
    for (channel, day), rows in group_by_folder(articles).items():
        part_files = list(
            tmp_path.glob(
                f"_versions/version=*2/channel={channel}/file_day={day}/part-*"
            )
        )
        assert (
            pq.read_metadata(part_files[0]).row_group(0).column(0).compression == "ZSTD"
        )
        texts = (
            row[name] or ""
            for row in rows
            for name in ("title", "url", "description", "summary")
        )
        expected.append(
            {
                "channel": channel,
                "file_day": day,
                "record_count": len(rows),
                "files_before": len({row["file_name"] for row in rows}),
                "first_seq": min(row["seq"] for row in rows),
                "last_seq": max(row["seq"] for row in rows),
                "text_bytes": len("".join(texts).encode()),
                "files_after": len(part_files),
            }
        )
    assert_same_rows(compaction.describe_compacted(table), expected)
    assert all(row["files_after"] <= row["files_before"] for row in expected)
    assert any(row["files_after"] > 1 for row in expected)


def test_compaction_aborts_on_record_count_mismatch(
    spark, articles, tmp_path, monkeypatch
):
    compaction.compact(articles.limit(5), str(tmp_path))
    real_join = compaction.lookup_join
    monkeypatch.setattr(
        compaction,
        "lookup_join",
        lambda df, *args, **kwargs: real_join(df.offset(1), *args, **kwargs),
    )
    with pytest.raises(compaction.RecordCountMismatchError):
        compaction.compact(articles, str(tmp_path))
    assert compaction.compacted_table(spark, str(tmp_path)).read().count() == 5


def test_retained_archive_contains_exactly_the_unexpired_files(
    spark, articles, tmp_path
):
    archive = RetainedArchive(spark, str(tmp_path))
    file_statuses = collect_dicts(archive.fill(articles))
    retained_files = {row["file_name"] for row in file_statuses if not row["expired"]}
    expected = [
        row for row in collect_dicts(articles) if row["file_name"] in retained_files
    ]
    assert_same_rows(archive.table.read().select(*articles.columns), expected)

    last_flushed_at = max(
        row["flushed_at"] for row in file_statuses if row["flushed_at"]
    )
    assert (
        not any(column(archive.expire(last_flushed_at), "expired"))
        and archive.table.version == 1
    )
    expiry_df = archive.expire(last_flushed_at + timedelta(hours=168))
    assert {
        row["flushed_at"] for row in collect_dicts(expiry_df) if not row["expired"]
    } == {last_flushed_at, None}
    assert set(column(archive.table.read(), "file_name")) == set(
        column(expiry_df.filter("NOT expired"), "file_name")
    )


@pytest.mark.parametrize("same_run", [True, False])
def test_expiry_rewrites_cutoff_partition_and_drops_older_partitions(
    spark, tmp_path, same_run
):
    names = [
        f"news_rss_{at(hours=hours):%F_%H-%M-%S}.json" for hours in range(0, 120, 6)
    ]
    archive = RetainedArchive(spark, f"{tmp_path}/copy")
    archive.fill(
        make_articles_df(
            spark, tmp_path, [article("Judul", file_name=name) for name in names]
        )
    )
    archive = archive if same_run else RetainedArchive(spark, f"{tmp_path}/copy")
    archive.expire(at(days=9, hours=7))

    def count_rows(folder):
        return sum(
            pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
        )

    unused_count = sum(map(count_rows, list_unused_folders(spark, archive.table.path)))
    assert count_rows(f"{archive.table.path}/_versions/version=0000000002") == 2
    assert (
        archive.table.read().count(),
        count_rows(archive.table.path) - unused_count,
        unused_count,
    ) == (10, 10, 0 if same_run else 12)
