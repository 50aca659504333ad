-- The marker before, between and after every code point.
SELECT source_id, '____' || regexp_replace(text, '(?s)(.)', '\1____', 'g') AS out_text FROM text_sources
