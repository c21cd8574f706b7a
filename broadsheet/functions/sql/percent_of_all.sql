round_even(10000 * $1 / sum($1) OVER (), 0) / 100
