SELECT topic, msg_partition, sum(n)::BIGINT AS message_count, coalesce(sum(size), 0)::BIGINT AS value_bytes,
       count(msg_key) AS key_count,
       first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
       coalesce(max(n) FILTER (msg_key IS NOT NULL), 0) AS top_key_count,
       sum(n) / avg(sum(n)) OVER (PARTITION BY topic) AS load_ratio
FROM (SELECT topic, msg_partition, msg_key, count(*) AS n, sum(strlen(msg_value)) AS size
      FROM (SELECT DISTINCT * FROM topic_messages) GROUP BY ALL)
GROUP BY topic, msg_partition
