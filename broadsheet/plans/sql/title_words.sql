SELECT channel, seq, pos::INT AS pos, word
FROM (SELECT channel, seq, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS pos
      FROM (SELECT channel, seq, string_split(lower(title), ' ') AS pieces FROM $articles))
WHERE $is_word(word)
