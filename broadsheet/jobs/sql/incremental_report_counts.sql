WITH dated AS (SELECT * FROM $articles WHERE day IS NOT NULL)
SELECT day, kind, label, count(*) AS item_count
FROM (SELECT day, 'word' AS kind, unnest(words) AS label FROM dated
      UNION ALL SELECT day, 'source', source FROM dated WHERE source IS NOT NULL
      UNION ALL SELECT day, 'hour', hour(fetched_ts)::VARCHAR FROM dated)
GROUP BY ALL
