SELECT replace(section, 'top_words', 'trending_words') AS section, pos, label, item_count, pct,
       NULL::VARCHAR AS url, NULL::VARCHAR AS fetch_timestamp
FROM $trend_report_job AS report
WHERE report.section = 'source_distribution' OR (report.section = 'top_words' AND pos <= 15)
UNION ALL
SELECT 'recent_news', row_number() OVER (ORDER BY coalesce(fetch_timestamp, '') DESC, channel, pos)::INT AS place,
       title, NULL, NULL, url, fetch_timestamp
FROM $snapshot_articles
WHERE snapshot_id IN (SELECT last(snapshot_id ORDER BY written_at, snapshot_id) FROM snapshot_files
                      WHERE channel IN ('api', 'rss') GROUP BY channel)
QUALIFY place <= 20
