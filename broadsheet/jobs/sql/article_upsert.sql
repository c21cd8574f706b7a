WITH versions AS (
    SELECT channel, url, title, source, published_at, fetched_ts, true AS archived, [seq] AS place FROM $articles
    UNION ALL
    SELECT channel, url, title, source, published_at, fetched_ts, false, [msg_partition, msg_offset] FROM $messages)
SELECT channel, url, title, source, published_at,
       min(fetched_ts) OVER article AS first_seen, fetched_ts AS last_seen,
       CASE WHEN NOT bool_or(archived) OVER article THEN 'inserted' WHEN archived THEN 'kept' ELSE 'updated' END
           AS action
FROM versions
WHERE url <> '' AND fetched_ts IS NOT NULL
WINDOW article AS (PARTITION BY channel, url)
QUALIFY row_number() OVER (article ORDER BY fetched_ts DESC, archived DESC, place DESC) = 1
