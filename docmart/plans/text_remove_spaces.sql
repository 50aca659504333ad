-- Every U+0020 removed.
SELECT source_id, replace(text, ' ', '') AS out_text FROM text_sources
