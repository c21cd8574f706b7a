SELECT *, coalesce(strftime($iso_time(time_text), '%H.%M.%S'), nullif(time_text, ''), 'N/A') AS clock
FROM (SELECT channel, seq,
             coalesce(nullif(title, ''), 'No title') AS title,
             coalesce(nullif(source, ''), 'Unknown') AS source,
             coalesce(nullif(url, ''), '#') AS url,
             left(coalesce(nullif(teaser, ''), 'No summary'), 200) || '...' AS teaser,
             coalesce(nullif(published_at, ''), fetch_timestamp, '') AS time_text
      FROM $articles)
