SELECT outlet, row_number() OVER (PARTITION BY outlet ORDER BY part DESC, word_count DESC, word)::INT AS word_rank,
       word, word_count, part * all_words / outlet_words AS lift
FROM (SELECT *, word_count / sum(word_count) OVER (PARTITION BY word) AS part,
             sum(word_count) OVER (PARTITION BY outlet) AS outlet_words, sum(word_count) OVER () AS all_words
      FROM $outlet_vocabularies)
WHERE word_count >= 3
QUALIFY word_rank <= 10
