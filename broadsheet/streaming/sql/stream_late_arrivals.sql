SELECT channel, msg_partition, msg_offset, url, fetched_ts,
       max(fetched_ts) OVER (PARTITION BY channel, msg_partition ORDER BY msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
FROM $messages
WHERE fetched_ts IS NOT NULL
QUALIFY fetched_ts < high_mark - INTERVAL 300 SECOND
