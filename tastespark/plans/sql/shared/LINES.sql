-- Interaction lines split on every comma with trailing empty fields dropped.
SELECT file, line_no, line, starts_with(line, 'user_id') AS is_header,
       string_split(rtrim(line, ','), ',') AS f,
       starts_with(file, 'interactions_train-') AS indexed
FROM interaction_lines
