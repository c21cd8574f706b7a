SELECT headline, count(DISTINCT outlet) AS outlet_count, count(DISTINCT url) AS url_count,
       first(outlet ORDER BY outlet_start, outlet) AS first_outlet,
       min(outlet_start) AS first_seen, max(outlet_start) AS last_joined
FROM $headline_sightings
GROUP BY headline
HAVING outlet_count >= 2
