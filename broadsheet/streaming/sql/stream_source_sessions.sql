WITH marked AS (
    SELECT channel, source, msg_time,
           coalesce(msg_time - INTERVAL 30 MINUTE > lag(msg_time) OVER history, true) AS opens
    FROM $messages WHERE source IS NOT NULL
    WINDOW history AS (PARTITION BY channel, source ORDER BY msg_time))
SELECT channel, source, started_at, max(msg_time) AS ended_at, count(*) AS article_count
FROM (SELECT *, max(msg_time) FILTER (opens) OVER (PARTITION BY channel, source ORDER BY msg_time) AS started_at
      FROM marked)
GROUP BY ALL
