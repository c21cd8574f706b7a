WITH archive AS $articles,
sent AS (
    SELECT channel, url, fetch_timestamp, min(msg_time) AS first_sent, count(*) AS sent_count
    FROM $messages WHERE url <> '' AND fetch_timestamp <> '' GROUP BY ALL),
compared AS (
    SELECT sent.*, count(seq) AS archived_count
    FROM sent LEFT JOIN archive USING (channel, url, fetch_timestamp) GROUP BY ALL)
SELECT compared.*,
       CASE WHEN archived_count = 0 AND (high_mark IS NULL OR first_sent > high_mark) THEN 'pending'
            WHEN archived_count < sent_count THEN 'lost'
            WHEN archived_count = sent_count THEN 'ok'
            ELSE 'duplicated' END AS status
FROM compared
LEFT JOIN (SELECT channel, max(consumer_ts) AS high_mark FROM archive GROUP BY channel) USING (channel)
