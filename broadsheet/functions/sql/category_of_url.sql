-- The site sections of each category, in order of priority.
CASE WHEN regexp_matches(lower($1), 'nasional|politik') THEN 'politics'
     WHEN regexp_matches(lower($1), 'bisnis|ekonomi|money') THEN 'economy'
     WHEN regexp_matches(lower($1), 'olahraga') THEN 'sports'
     WHEN regexp_matches(lower($1), 'teknologi|digital') THEN 'technology'
     WHEN regexp_matches(lower($1), 'hiburan|entertainment') THEN 'entertainment'
     WHEN regexp_matches(lower($1), 'kesehatan|health') THEN 'health'
     ELSE 'general' END
