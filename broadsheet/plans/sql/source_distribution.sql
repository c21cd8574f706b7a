SELECT source,
       row_number() OVER (ORDER BY article_count DESC, source)::INT AS source_rank,
       article_count,
       $percent_of_all(article_count) AS pct
FROM (SELECT source, count(*) AS article_count FROM $articles WHERE source IS NOT NULL GROUP BY source)
