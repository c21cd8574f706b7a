SELECT title_category, url_category, count(*) AS article_count,
       count(*) / sum(count(*)) OVER (PARTITION BY title_category) AS share,
       title_category = url_category AS agree
FROM $articles
GROUP BY title_category, url_category
