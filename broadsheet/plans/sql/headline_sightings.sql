SELECT trim(regexp_replace(lower(title), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS headline, outlet, url,
       min(fetched_ts) OVER (PARTITION BY headline, outlet) AS outlet_start
FROM $articles
WHERE fetched_ts IS NOT NULL AND outlet IS NOT NULL AND headline <> ''
