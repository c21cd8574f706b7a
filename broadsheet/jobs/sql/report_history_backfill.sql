WITH filed AS (
    SELECT try_cast(regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS DATE) AS file_day, words FROM $articles),
daily AS (
    SELECT file_day, word, count(*) AS n FROM (SELECT file_day, unnest(words) AS word FROM filed) GROUP BY ALL)
SELECT report_day, row_number() OVER (PARTITION BY report_day ORDER BY sum(n) DESC, word)::INT AS word_rank,
       word, sum(n)::BIGINT AS word_count
FROM (SELECT DISTINCT file_day AS report_day FROM filed) JOIN daily ON file_day <= report_day
GROUP BY report_day, word
QUALIFY word_rank <= 20
