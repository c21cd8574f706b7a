list_filter(string_split(lower($1), ' '), lambda piece: $is_word(piece))
