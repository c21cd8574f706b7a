WITH profiles AS (
    SELECT outlet, word, word_count / sqrt(sum(word_count * word_count) OVER (PARTITION BY outlet)) AS weight
    FROM $outlet_vocabularies)
SELECT a.outlet AS outlet_a, b.outlet AS outlet_b, count(*) AS shared_words,
       least(sum(a.weight * b.weight), 1) AS similarity
FROM profiles AS a JOIN profiles AS b ON a.word = b.word AND a.outlet < b.outlet
GROUP BY ALL
