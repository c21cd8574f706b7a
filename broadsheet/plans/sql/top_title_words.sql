SELECT word,
       row_number() OVER (ORDER BY count(*) DESC, word)::INT AS word_rank,
       count(*) AS word_count,
       100 * count(*) / max(count(*)) OVER () AS relative_pct
FROM (SELECT unnest(words) AS word FROM $articles)
GROUP BY word
QUALIFY word_rank <= 20
