-- ISO text as a UTC timestamp; null for any other text.
CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
      AND $1 NOT LIKE '0000%'
     THEN try_cast(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(
         CASE WHEN $1[-6] IN ('+', '-')
              THEN try_cast($1[-6] || '1' AS INT) * (try_cast($1[-5:-4] AS INT) * 60 + try_cast($1[-2:] AS INT))
              ELSE 0 END)
END
