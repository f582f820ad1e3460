-- Data lines 11 to 15 of each device file.
SELECT file_name, line_no, line
FROM (SELECT file_name, line_no, line,
             row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS pos
      FROM pond_lines WHERE line_no <> 0)
WHERE pos > 10 AND pos <= 15
