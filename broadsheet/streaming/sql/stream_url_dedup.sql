WITH RECURSIVE queued AS (
    SELECT *, row_number() OVER (PARTITION BY channel, url ORDER BY msg_time, msg_partition, msg_offset) AS place
    FROM (SELECT * REPLACE (coalesce(url, '') AS url) FROM $messages)
    WHERE channel = 'api' OR url <> ''),
passed AS (
    SELECT channel, url, place, msg_time FROM queued WHERE place = 1
    UNION ALL
    SELECT channel, url, min(q.place), min(q.msg_time)
    FROM passed AS p JOIN queued AS q USING (channel, url)
    WHERE q.msg_time >= p.msg_time + INTERVAL 24 HOUR
    GROUP BY channel, url)
SELECT channel, msg_partition, msg_offset, msg_time, url, title, source
FROM queued JOIN passed USING (channel, url, place, msg_time)
