-- The entries of the trend report over a relation with words, source and fetched_ts.
SELECT 'top_words' AS section, row_number() OVER (ORDER BY count(*) DESC, label)::INT AS pos, label,
       count(*) AS item_count, NULL::DOUBLE AS pct
FROM (SELECT unnest(words) AS label FROM $1) GROUP BY label QUALIFY pos <= 20
UNION ALL
SELECT 'source_distribution', row_number() OVER (ORDER BY n DESC, source)::INT, source, n, $percent_of_all(n)
FROM (SELECT source, count(*) AS n FROM $1 WHERE source IS NOT NULL GROUP BY source)
UNION ALL
SELECT 'volume_by_hour', row_number() OVER (ORDER BY hour)::INT, hour::VARCHAR, count(*), NULL
FROM (SELECT hour(fetched_ts) AS hour FROM $1 WHERE fetched_ts IS NOT NULL) GROUP BY hour
