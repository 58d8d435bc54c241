-- A quotient to a number of places. DuckDB divides decimals as doubles, which rounds some exact
-- halves the wrong way, so the rounding is done in integers.
sign($1) * sign($2)
* ((2 * abs($1::HUGEINT) * (10 ** $3)::HUGEINT + abs($2)) // (2 * nullif(abs($2::HUGEINT), 0)))
/ 10 ** $3
