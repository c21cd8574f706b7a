SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word)::INT AS word_rank,
       word, count(*) AS word_count
FROM (SELECT word, date_trunc('hour', msg_time) - to_hours(unnest(range(6))) AS window_start
      FROM (SELECT msg_time, unnest(words) AS word FROM $messages))
GROUP BY window_start, word
QUALIFY word_rank <= 15
