SELECT word,
       sum(n)::BIGINT AS article_count,
       first(hour ORDER BY n DESC, hour)::INT AS peak_hour,
       max(n) AS peak_count,
       max(n) / sum(n) AS peak_share
FROM (SELECT word, hour(published_ts + INTERVAL 7 HOUR) AS hour, count(*) AS n
      FROM (SELECT published_ts, unnest(list_distinct(words)) AS word FROM $articles)
      WHERE published_ts IS NOT NULL
      GROUP BY ALL)
GROUP BY word
ORDER BY article_count DESC, word
LIMIT 20
