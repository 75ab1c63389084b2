-- with: LINES CHECKED
SELECT file, line_no, line, reason FROM CHECKED WHERE reason IS NOT NULL
