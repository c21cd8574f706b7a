WITH marked AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER (PARTITION BY channel, url ORDER BY fetched_ts, seq) AS is_new
    FROM $articles WHERE fetched_ts IS NOT NULL AND url <> '' AND title <> ''),
numbered AS (
    SELECT *, count_if(is_new) OVER (PARTITION BY channel, url ORDER BY fetched_ts, seq)::INT AS version_no
    FROM marked)
SELECT channel, url, version_no, title,
       min(fetched_ts) AS valid_from,
       lead(min(fetched_ts)) OVER (PARTITION BY channel, url ORDER BY version_no) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY channel, url, version_no, title
