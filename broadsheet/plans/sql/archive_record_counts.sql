SELECT wanted AS channel,
       count(seq) AS record_count,
       count(title) AS with_title,
       count(source) AS with_source,
       count(coalesce(fetch_timestamp, published_at)) AS with_any_time,
       count(fetched_ts) AS with_valid_time
FROM (VALUES ('api'), ('rss'), ('all')) AS channels(wanted)
LEFT JOIN $articles AS a ON wanted IN (a.channel, 'all')
GROUP BY wanted
