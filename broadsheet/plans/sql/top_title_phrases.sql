WITH placed AS $title_words,
counts AS (
    SELECT day, one.word || ' ' || two.word AS phrase, count(*) AS phrase_count
    FROM $articles AS a JOIN placed AS one USING (channel, seq) JOIN placed AS two USING (channel, seq)
    WHERE two.pos = one.pos + 1 AND day IS NOT NULL
    GROUP BY ALL)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY phrase_count DESC, phrase)::INT AS phrase_rank,
       phrase, phrase_count
FROM counts
QUALIFY phrase_rank <= 20
