WITH counts AS (
    SELECT category, isodow(moment) AS weekday, hour(moment) AS hour, count(*) AS n
    FROM (SELECT title_category AS category, coalesce(published_ts, fetched_ts) + INTERVAL 7 HOUR AS moment
          FROM $articles)
    WHERE moment IS NOT NULL
    GROUP BY ALL),
cells AS (
    SELECT category, (cell // 24 + 1)::INT AS weekday, (cell % 24)::INT AS hour
    FROM (SELECT category, unnest(range(168)) AS cell FROM (SELECT DISTINCT category FROM counts)))
SELECT category, cells.weekday, cells.hour, coalesce(n, 0) AS article_count,
       coalesce(n, 0) / sum(n) OVER (PARTITION BY category) AS share
FROM cells LEFT JOIN counts USING (category, weekday, hour)
