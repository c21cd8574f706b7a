WITH dated AS (SELECT day, words FROM $articles WHERE day IS NOT NULL),
daily AS (
    SELECT day, word, count(*) AS article_count
    FROM (SELECT day, unnest(list_distinct(words)) AS word FROM dated) GROUP BY day, word),
compared AS (
    SELECT d.day, d.word, d.article_count, coalesce(sum(p.article_count), 0)::BIGINT AS prior_count,
           7 * (d.article_count + 1) / (prior_count + 7) AS growth
    FROM daily AS d LEFT JOIN daily AS p ON p.word = d.word AND d.day - p.day BETWEEN 1 AND 7
    WHERE d.article_count >= 3 AND d.day >= (SELECT min(day) + 7 FROM dated)
    GROUP BY d.day, d.word, d.article_count)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY growth DESC, word)::INT AS word_rank,
       word, article_count, prior_count, growth
FROM compared
QUALIFY word_rank <= 20
