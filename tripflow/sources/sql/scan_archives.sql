SELECT file_name[1:4] || '-' || file_name[5:6] AS load_month, file_name, modified_at,
    octet_length(content) AS size_bytes
FROM trip_archives
WHERE regexp_matches(file_name, '^[0-9]{6}') AND ends_with(file_name, '.zip')
