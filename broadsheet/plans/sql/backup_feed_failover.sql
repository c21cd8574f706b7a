SELECT b.fetch_id, b.feed_id, b.fetched_at, backup_for AS main_feed_id, m.fetch_id AS main_fetch_id,
       m.http_status AS main_status,
       m.fetch_id IS NOT NULL AND coalesce(m.http_status >= 400, true) AS use_backup
FROM feed_fetches AS b
JOIN feeds USING (feed_id)
LEFT JOIN feed_fetches AS m ON m.feed_id = backup_for AND m.fetched_at <= b.fetched_at
WHERE backup_for IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.fetch_id ORDER BY m.fetched_at DESC, m.fetch_id DESC) = 1
