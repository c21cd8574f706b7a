SELECT c.*, count(m.msg_offset) AS backlog_count, min(m.msg_time) AS oldest_waiting
FROM (SELECT group_name, topic, msg_partition, committed_at, min(next_offset) AS next_offset
      FROM consumer_commits GROUP BY ALL) AS c
LEFT JOIN (SELECT DISTINCT topic, msg_partition, msg_offset, msg_time FROM topic_messages) AS m
       ON m.topic = c.topic AND m.msg_partition = c.msg_partition
      AND m.msg_offset >= c.next_offset AND m.msg_time <= c.committed_at
GROUP BY ALL
