-- The bucketed copy holds exactly the rows of the return lines.
SELECT * FROM dispatch_lines
