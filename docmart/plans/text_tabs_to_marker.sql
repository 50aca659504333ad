-- Each tab becomes four underscores.
SELECT source_id, replace(text, chr(9), '____') AS out_text FROM text_sources
