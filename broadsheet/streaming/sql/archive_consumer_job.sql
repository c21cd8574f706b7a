SELECT channel, msg_partition, msg_offset, title, description, summary, url, image, source, published_at,
       fetch_timestamp, api_source, rss_source,
       coalesce(consumer_timestamp, strftime(msg_time, '%Y-%m-%dT%H:%M:%S.%f')) AS consumer_timestamp
FROM $messages
