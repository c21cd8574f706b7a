SELECT outlet, word, count(*) AS word_count
FROM (SELECT outlet, unnest(words) AS word FROM $articles WHERE outlet IS NOT NULL)
GROUP BY outlet, word
