WITH consumed AS $messages
SELECT * FROM $report_of(consumed)
