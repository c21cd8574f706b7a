WITH sources AS (
    SELECT source, first(outlet ORDER BY n DESC, outlet) AS outlet, sum(n)::BIGINT AS article_count,
           max(n) / sum(n) AS purity, sum(api) AS from_services,
           purity > 0.5 AND trim(source, ' ') NOT IN ('', 'Unknown') AS is_own_name
    FROM (SELECT source, outlet, count(*) AS n, count(*) FILTER (channel = 'api') AS api
          FROM $articles WHERE source IS NOT NULL AND outlet IS NOT NULL GROUP BY ALL)
    GROUP BY source)
SELECT source, outlet, article_count, purity,
       (SELECT first(o.source ORDER BY o.from_services DESC, o.article_count DESC, o.source)
        FROM sources AS o WHERE o.outlet = s.outlet AND o.is_own_name AND s.is_own_name) AS canonical_source
FROM sources AS s
