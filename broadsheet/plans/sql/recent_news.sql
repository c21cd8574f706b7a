SELECT row_number() OVER (ORDER BY coalesce(fetch_timestamp, '') DESC, channel, seq)::INT AS pos,
       channel, seq, title, url, source, published_at, fetch_timestamp
FROM (SELECT * FROM $articles QUALIFY row_number() OVER (PARTITION BY channel ORDER BY seq DESC) <= 50)
QUALIFY pos <= 20
