WITH lists AS (
    SELECT response_id, provider, fetched_at, json_extract($as_json(body), '$.articles[*]') AS list
    FROM (SELECT DISTINCT * FROM api_responses)
    WHERE provider IN ('gnews', 'newsapi') AND http_status < 400)
SELECT response_id, pos::INT AS pos,
       coalesce(nullif(article ->> 'url', ''), article ->> 'link', '') AS url,
       coalesce(article ->> 'title', '') AS title,
       coalesce(article ->> 'description', '') AS description,
       coalesce(article ->> (CASE provider WHEN 'gnews' THEN 'image' ELSE 'urlToImage' END), '') AS image,
       coalesce(article ->> '$.source.name', 'Unknown') AS source,
       coalesce(article ->> 'publishedAt', '') AS published_at,
       fetched_at, provider AS api_source
FROM (SELECT * EXCLUDE (list), unnest(list) AS article, generate_subscripts(list, 1) AS pos FROM lists)
WHERE json_type(article) = 'OBJECT'
