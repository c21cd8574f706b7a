WITH consumed AS $messages
SELECT r.msg_partition AS rss_partition, r.msg_offset AS rss_offset,
       a.msg_partition AS api_partition, a.msg_offset AS api_offset,
       url, epoch_us(a.msg_time) - epoch_us(r.msg_time) AS lag_micros
FROM consumed AS r JOIN consumed AS a USING (url)
WHERE r.channel = 'rss' AND a.channel = 'api' AND url <> '' AND abs(lag_micros) <= 3600000000
