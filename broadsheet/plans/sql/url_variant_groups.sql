WITH parts AS (
    SELECT channel, url,
           regexp_extract(url, '^[^/]*//([^/?#]*)([^?#]*)\??([^#]*)', ['host', 'path', 'query']) AS part,
           list_filter(string_split(part['query'], '&'), lambda p: p <> '' AND NOT starts_with(p, 'utm_')) AS kept
    FROM $articles WHERE url ILIKE 'http://%' OR url ILIKE 'https://%')
SELECT regexp_replace(lower(part.host), '^www\.', '') || rtrim(part.path, '/')
           || CASE WHEN len(kept) > 0 THEN '?' || array_to_string(kept, '&') ELSE '' END AS base_url,
       count(DISTINCT url) AS variant_count,
       count(*) AS article_count,
       count(DISTINCT channel)::INT AS channel_count,
       first(url ORDER BY length(url), url) AS shortest_url
FROM parts
GROUP BY base_url
HAVING variant_count >= 2
