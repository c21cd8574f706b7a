SELECT hour, printf('%02d:00 - %02d:00', hour, hour + 1) AS hour_label, count(*) AS article_count
FROM (SELECT hour(fetched_ts)::INT AS hour FROM $articles WHERE fetched_ts IS NOT NULL)
GROUP BY hour
