"""Channels, Kafka topics and explicit schemas for all inputs. The library never infers a schema."""

API, RSS = "api", "rss"
CHANNELS = (API, RSS)
TOPICS = {API: "news-api", RSS: "news-rss"}

# Article fields sent by each channel's producer. `timestamp` is the fetch time.
MESSAGE_FIELDS = {
    API: (
        "title",
        "description",
        "url",
        "image",
        "source",
        "published_at",
        "timestamp",
        "api_source",
    ),
    RSS: (
        "title",
        "url",
        "summary",
        "source",
        "published_at",
        "timestamp",
        "rss_source",
    ),
}

# Union of the archived article columns across both channels.
ARTICLE_COLUMNS = (
    "title",
    "description",
    "summary",
    "url",
    "image",
    "source",
    "published_at",
    "fetch_timestamp",
    "api_source",
    "rss_source",
    "consumer_timestamp",
)

# Timestamps are stored in UTC without a time zone, so they are read as instants.
TABLES = {
    "feeds": "feed_id bigint, feed_name string, feed_url string, backup_for bigint",
    "api_responses": "response_id bigint, provider string, fetched_at timestamp, http_status int, body string",
    "feed_fetches": "fetch_id bigint, feed_id bigint, fetched_at timestamp, http_status int, body string",
    "topic_messages": (
        "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, "
        "msg_key string, msg_value string"
    ),
    "consumer_commits": (
        "group_name string, topic string, msg_partition int, next_offset bigint, committed_at timestamp"
    ),
    "api_archive": (
        "seq bigint, file_name string, title string, description string, url string, image string, "
        "source string, published_at string, fetch_timestamp string, api_source string, "
        "consumer_timestamp string"
    ),
    "rss_archive": (
        "seq bigint, file_name string, title string, url string, summary string, source string, "
        "published_at string, fetch_timestamp string, rss_source string, consumer_timestamp string"
    ),
    "snapshot_files": "snapshot_id bigint, channel string, written_at timestamp, content string",
}


def json_name(column: str) -> str:
    """Return the JSON field name for an article column. Only ``fetch_timestamp`` has a different name."""
    return "timestamp" if column == "fetch_timestamp" else column
