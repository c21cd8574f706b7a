SELECT *, coalesce(flushed_at < max(flushed_at) OVER () - INTERVAL 168 HOUR, false) AS expired
FROM (SELECT channel, file_name, try_strptime(right(file_name, 24), '%Y-%m-%d_%H-%M-%S.json') AS flushed_at,
             count(*) AS record_count
      FROM $articles GROUP BY channel, file_name)
