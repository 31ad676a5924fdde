-- uses: delivered_lines, parsed_lines, delivered_silver_rows
SELECT entity, source_file, landed_at, line_count, size_bytes,
       coalesce(ingested, 0) AS bronze_rows,
       coalesce(rescued, 0) AS rescued_rows,
       coalesce(unreadable, 0) AS unreadable_rows,
       coalesce(kept, 0) AS silver_rows
FROM (
    SELECT entity, source_file, landed_at, count(*) AS line_count, sum(strlen(json_line) + 1)::BIGINT AS size_bytes
    FROM delivered_lines
    GROUP BY ALL
)
LEFT JOIN (
    SELECT entity, source_file, landed_at,
           count(*) AS ingested, count(rescued_fields) AS rescued, count(*) - count(record) AS unreadable
    FROM parsed_lines
    GROUP BY ALL
) USING (entity, source_file, landed_at)
LEFT JOIN delivered_silver_rows USING (entity, source_file, landed_at)
