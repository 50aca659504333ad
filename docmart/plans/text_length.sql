-- Length in code points.
SELECT source_id, CAST(length(text) AS BIGINT) AS n_chars FROM text_sources
