WITH counts AS (
    SELECT category, word, count(*) AS article_count, sum(count(*)) OVER (PARTITION BY word) AS anywhere
    FROM (SELECT url_category AS category, unnest(list_distinct(words)) AS word FROM $articles
          WHERE title_category = 'general' AND url_category <> 'general')
    GROUP BY category, word)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY article_count DESC, word)::INT AS word_rank,
       word, article_count, article_count / anywhere AS purity
FROM counts
WHERE article_count >= 3 AND 5 * article_count >= 4 * anywhere
QUALIFY word_rank <= 20
