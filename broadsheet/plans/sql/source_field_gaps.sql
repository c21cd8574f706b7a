SELECT channel, coalesce(source, '') AS source, count(*) AS article_count,
       count(*) - count(nullif(title, '')) AS no_title,
       count(*) - count(nullif(url, '')) AS no_url,
       count(*) - count(nullif(teaser, '')) AS no_teaser,
       count(*) - count(published_ts) AS bad_published,
       count(*) - count(fetched_ts) AS bad_fetched,
       count(*) FILTER (published_ts > fetched_ts) AS published_after_fetch
FROM $articles
GROUP BY 1, 2
