WITH members AS (SELECT DISTINCT lower(title) AS headline, unnest(words) AS word FROM $articles),
counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM members)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS pair_count, a.n AS count_a, b.n AS count_b,
       count(*) * (SELECT count(DISTINCT headline) FROM members) / (a.n * b.n) AS lift
FROM counted AS a JOIN counted AS b ON a.headline = b.headline AND a.word < b.word
GROUP BY a.word, b.word, a.n, b.n
HAVING count(*) >= 5
