SELECT outlet,
       count(*) FILTER (rss IS NULL) AS api_only,
       count(*) FILTER (api IS NULL) AS rss_only,
       count(api - rss) AS in_both,
       count(*) FILTER (rss < api) AS rss_first,
       avg(api - rss) / 1e6 AS mean_lead_seconds
FROM (SELECT outlet, url,
             min(epoch_us(fetched_ts)) FILTER (channel = 'api') AS api,
             min(epoch_us(fetched_ts)) FILTER (channel = 'rss') AS rss
      FROM $articles WHERE fetched_ts IS NOT NULL AND outlet IS NOT NULL GROUP BY ALL)
GROUP BY outlet
