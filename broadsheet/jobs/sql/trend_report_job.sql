WITH archive AS $articles
SELECT * FROM $report_of(archive)
