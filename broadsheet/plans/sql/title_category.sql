SELECT channel, seq, title_category AS category FROM $articles
