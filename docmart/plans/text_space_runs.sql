-- Space runs replaced by the five, three, two cascade.
SELECT source_id,
       replace(replace(replace(text, '     ', '____'), '   ', '____'), '  ', '____') AS out_text
FROM text_sources
