SELECT channel, msg_partition, msg_offset, resumed_from, url, title, source, fetch_timestamp
FROM $messages
LEFT JOIN (SELECT topic, msg_partition, first(next_offset ORDER BY committed_at DESC, next_offset) AS resumed_from
           FROM consumer_commits WHERE group_name = 'news-consumer-group' GROUP BY ALL) USING (topic, msg_partition)
WHERE resumed_from IS NULL OR msg_offset >= resumed_from
