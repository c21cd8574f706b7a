WITH counts AS (
    SELECT channel, date_trunc('hour', fetched_ts) AS hour_start, count(*) AS n
    FROM $articles WHERE fetched_ts IS NOT NULL GROUP BY ALL),
hours AS (
    SELECT channel, hour_start, coalesce(n, 0) AS article_count
    FROM (SELECT channel, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
          FROM counts GROUP BY channel)
    LEFT JOIN counts USING (channel, hour_start)),
compared AS (
    SELECT h.*, median(p.article_count::DOUBLE) AS usual_count, mad(p.article_count::DOUBLE) AS spread
    FROM hours AS h JOIN hours AS p
      ON p.channel = h.channel AND hour(p.hour_start) = hour(h.hour_start)
     AND h.hour_start::DATE - p.hour_start::DATE BETWEEN 1 AND 14
    GROUP BY ALL HAVING count(*) = 14)
SELECT *, (article_count - usual_count) / greatest(spread, 1) AS score,
       CASE WHEN score >= 4 THEN 'spike' WHEN score <= -4 THEN 'drop' ELSE 'normal' END AS flag
FROM compared
