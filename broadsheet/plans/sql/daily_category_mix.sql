WITH counts AS (
    SELECT day, title_category AS category, count(*) AS url_count
    FROM (SELECT * FROM $articles WHERE day IS NOT NULL AND url <> ''
          QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_ts, channel, seq) = 1)
    GROUP BY ALL)
SELECT c.*, c.url_count / sum(c.url_count) OVER (PARTITION BY c.day) AS share,
       c.url_count - coalesce(p.url_count, 0) AS count_change
FROM counts AS c LEFT JOIN counts AS p ON p.category = c.category AND p.day = c.day - 1
