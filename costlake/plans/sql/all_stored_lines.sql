-- The line-item table once every delivered line has been stored.
SELECT * FROM stored_lines
