SELECT channel, url, seq, title, source, published_at, fetch_timestamp,
       count(*) OVER (PARTITION BY channel, url) AS copies
FROM (SELECT * REPLACE (coalesce(url, '') AS url) FROM $articles)
WHERE channel = 'api' OR url <> ''
QUALIFY seq = min(seq) OVER (PARTITION BY channel, url)
