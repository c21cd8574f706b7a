WITH fetches AS (
    SELECT DISTINCT fetch_id, feed_id, fetched_at, coalesce(http_status >= 400, true) AS failed FROM feed_fetches),
ordered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER history AS successes, lead(fetched_at) OVER history AS next_at
    FROM fetches WINDOW history AS (PARTITION BY feed_id ORDER BY fetched_at, fetch_id))
SELECT first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id, feed_id, feed_name,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at,
       last(next_at ORDER BY fetched_at, fetch_id) AS recovered_at, count(*) AS failed_count
FROM ordered LEFT JOIN feeds USING (feed_id)
WHERE failed
GROUP BY feed_id, feed_name, successes
