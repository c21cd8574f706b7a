SELECT * EXCLUDE (response_id, pos), $category_of_title(title) AS msg_key
FROM $api_response_articles
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id, pos) = 1
