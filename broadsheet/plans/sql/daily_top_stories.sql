WITH covered AS (
    SELECT day, story_headline, outlet, url, hour(fetched_ts) AS hour,
           count(*) OVER (PARTITION BY day, story_headline, hour(fetched_ts)) AS in_hour
    FROM $articles JOIN $story_clusters ON headline = lower(title)
    WHERE day IS NOT NULL AND outlet IS NOT NULL),
reach AS (
    SELECT day, story_headline, count(DISTINCT outlet) AS outlet_count, count(DISTINCT url) AS url_count,
           first(hour ORDER BY in_hour DESC, hour)::INT AS peak_hour
    FROM covered GROUP BY ALL)
SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY outlet_count DESC, url_count DESC, story_headline)::INT
           AS story_rank,
       story_headline, outlet_count, url_count, peak_hour
FROM reach
QUALIFY story_rank <= 10
