WITH charted AS (
    SELECT day, word, count(*) AS n, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, word) AS place
    FROM (SELECT day, unnest(words) AS word FROM $articles WHERE day IS NOT NULL)
    GROUP BY day, word
    QUALIFY place <= 20)
SELECT word, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count,
       min(place)::INT AS best_rank, sum(n)::BIGINT AS word_count
FROM (SELECT *, day - row_number() OVER (PARTITION BY word ORDER BY day)::INT AS streak FROM charted)
GROUP BY word, streak
