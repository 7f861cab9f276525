-- A truncated typed review table: no rows, the loader's nine columns.
SELECT * FROM ({typed_review}) WHERE false
