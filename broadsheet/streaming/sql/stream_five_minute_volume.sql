SELECT channel, time_bucket(INTERVAL 5 MINUTE, fetched_ts) AS window_start, count(*) AS article_count,
       min(fetched_ts) AS first_time, max(fetched_ts) AS last_time
FROM $messages
WHERE fetched_ts IS NOT NULL
GROUP BY ALL
