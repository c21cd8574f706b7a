SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY msg_time, msg_partition, msg_offset)::INT AS pos,
       msg_partition, msg_offset, title, description, summary, url, source, published_at, fetch_timestamp
FROM (SELECT * FROM $messages
      QUALIFY row_number() OVER (
          PARTITION BY channel ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) <= 50)
