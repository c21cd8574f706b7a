SELECT channel, seq, url_category AS category FROM $articles
