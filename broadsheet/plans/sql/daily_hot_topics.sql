SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY outlet_count DESC, url_count DESC, word)::INT AS word_rank,
       word, outlet_count, url_count
FROM (SELECT day, word, count(DISTINCT outlet) AS outlet_count, count(DISTINCT url) AS url_count
      FROM (SELECT day, outlet, url, unnest(words) AS word FROM $articles)
      WHERE day IS NOT NULL AND outlet IS NOT NULL
      GROUP BY day, word)
QUALIFY word_rank <= 20
