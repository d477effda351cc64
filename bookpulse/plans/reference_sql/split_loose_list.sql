-- Categories text without brackets and single quotes, split on commas.
SELECT raw, string_split(replace(replace(replace(raw, '[', ''), ']', ''), '''', ''), ',') AS pieces
FROM (SELECT DISTINCT categories AS raw FROM book_catalog WHERE categories IS NOT NULL)
