SELECT outlet,
       count(*) FILTER (outlet = first_outlet) AS lead_count,
       count(*) FILTER (outlet <> first_outlet) AS follow_count,
       median(epoch_us(outlet_start) - epoch_us(first_seen)) FILTER (outlet <> first_outlet) / 1e6
           AS median_lag_seconds
FROM (SELECT DISTINCT headline, outlet, outlet_start FROM $headline_sightings)
JOIN $syndicated_headlines USING (headline)
GROUP BY outlet
