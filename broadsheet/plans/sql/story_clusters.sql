WITH RECURSIVE headlines AS (
    SELECT lower(title) AS headline, min(fetched_ts) AS first_seen, list_distinct(first(words)) AS items,
           row_number() OVER (ORDER BY min(fetched_ts), lower(title)) AS id
    FROM $articles WHERE fetched_ts IS NOT NULL AND len(list_distinct(words)) >= 4 GROUP BY lower(title)),
members AS (SELECT id, first_seen, len(items) AS size, unnest(items) AS word FROM headlines),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM members AS a JOIN members AS b USING (word)
    WHERE abs(epoch_us(a.first_seen) - epoch_us(b.first_seen)) <= 86400000000
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))),
reached(id, origin) AS (
    SELECT id, id FROM headlines
    UNION
    SELECT other, origin FROM reached JOIN links ON one = id WHERE origin < other)
SELECT h.headline, h.first_seen, s.headline AS story_headline, count(*) OVER (PARTITION BY story) AS story_size
FROM (SELECT id, min(origin) AS story FROM reached GROUP BY id)
JOIN headlines AS h USING (id)
JOIN headlines AS s ON s.id = story
