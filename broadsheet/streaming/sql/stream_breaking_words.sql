WITH consumed AS $messages,
mentions AS (SELECT DISTINCT unnest(words) AS word, msg_time, source FROM consumed),
emergences AS (
    SELECT word, msg_time AS emerged_at
    FROM (SELECT DISTINCT word, msg_time FROM mentions)
    QUALIFY msg_time - INTERVAL 24 HOUR
        > coalesce(lag(msg_time) OVER (PARTITION BY word ORDER BY msg_time), (SELECT min(msg_time) FROM consumed)))
SELECT word, emerged_at, min(msg_time) AS alerted_at
FROM emergences JOIN mentions USING (word)
WHERE msg_time >= emerged_at AND msg_time < emerged_at + INTERVAL 1 HOUR AND source IS NOT NULL
GROUP BY word, emerged_at, source
QUALIFY row_number() OVER (PARTITION BY word, emerged_at ORDER BY min(msg_time)) = 3
