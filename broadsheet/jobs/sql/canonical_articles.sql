SELECT channel, seq, coalesce(api_source, rss_source) AS provider, url, title, description, summary, image,
       source, published_at, published_ts, fetched_ts, consumer_ts, title_category AS category
FROM $articles
