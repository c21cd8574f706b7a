WITH lists AS (
    SELECT *, json_extract(CASE WHEN json_type(doc) = 'OBJECT' THEN doc -> 'articles' ELSE doc END, '$[*]') AS list
    FROM (SELECT *, $as_json(content) AS doc FROM snapshot_files))
SELECT snapshot_id, pos::INT AS pos, channel, written_at,
       article ->> 'title' AS title,
       article ->> 'description' AS description,
       article ->> 'summary' AS summary,
       article ->> 'url' AS url,
       article ->> 'source' AS source,
       article ->> 'published_at' AS published_at,
       article ->> 'timestamp' AS fetch_timestamp,
       article ->> 'consumer_timestamp' AS consumer_timestamp
FROM (SELECT snapshot_id, channel, written_at, unnest(list) AS article, generate_subscripts(list, 1) AS pos
      FROM lists)
WHERE json_type(article) = 'OBJECT'
