WITH polls AS (SELECT DISTINCT response_id, provider, fetched_at, http_status FROM api_responses),
used AS (
    SELECT p.*, count(*) AS usage
    FROM polls AS p JOIN polls AS e
      ON e.provider = p.provider AND e.fetched_at > p.fetched_at - INTERVAL 24 HOUR AND e.fetched_at <= p.fetched_at
    GROUP BY ALL)
SELECT provider, fetched_at::DATE AS day, count(*) AS poll_count,
       count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed_count,
       count(*) FILTER (http_status = 429) AS rate_limited_count,
       max(usage) AS peak_usage,
       count(*) FILTER (usage > 100) AS over_quota_count
FROM used
GROUP BY ALL
