-- The distinct messages of the news topics that hold a JSON object, with its fields.
SELECT topic, topic[6:] AS channel, msg_partition, msg_offset, msg_time,
       article ->> 'title' AS title,
       article ->> 'description' AS description,
       article ->> 'summary' AS summary,
       article ->> 'url' AS url,
       article ->> 'image' AS image,
       article ->> 'source' AS source,
       article ->> 'published_at' AS published_at,
       article ->> 'timestamp' AS fetch_timestamp,
       article ->> 'api_source' AS api_source,
       article ->> 'rss_source' AS rss_source,
       article ->> 'consumer_timestamp' AS consumer_timestamp,
       $iso_time(fetch_timestamp) AS fetched_ts,
       $words_of(title) AS words
FROM (SELECT DISTINCT *, $as_json(msg_value) AS article FROM topic_messages)
WHERE topic IN ('news-api', 'news-rss') AND json_type(article) = 'OBJECT'
