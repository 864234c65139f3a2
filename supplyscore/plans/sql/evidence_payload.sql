SELECT id, filename, file_data, CAST(octet_length(file_data) AS BIGINT) AS byte_length
FROM evidence_files
