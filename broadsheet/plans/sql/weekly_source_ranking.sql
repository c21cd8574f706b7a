WITH ranked AS (
    SELECT week_start, source, count(*) AS article_count,
           count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share,
           rank() OVER (PARTITION BY week_start ORDER BY count(*) DESC)::INT AS source_rank
    FROM (SELECT date_trunc('week', day)::DATE AS week_start, source FROM $articles)
    WHERE week_start IS NOT NULL AND source IS NOT NULL
    GROUP BY week_start, source)
SELECT r.*, p.source_rank AS previous_rank
FROM ranked AS r LEFT JOIN ranked AS p ON p.source = r.source AND p.week_start = r.week_start - 7
