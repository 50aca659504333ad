-- .txt rows with CRLF and lone CR turned into LF.
SELECT source_id, path, regexp_replace(text, '\r\n?', chr(10), 'g') AS text
FROM text_sources WHERE suffix(path, '.txt')
