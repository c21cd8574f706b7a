-- Whether a lower-cased piece of a headline counts as a word.
regexp_full_match($1, '[a-z0-9]{4,}') AND $1 NOT IN (
    'yang', 'dari', 'untuk', 'dengan', 'dalam', 'adalah', 'tidak', 'akan', 'telah', 'dapat', 'atau', 'juga',
    'lebih', 'pada', 'saat', 'hari', 'were', 'been')
