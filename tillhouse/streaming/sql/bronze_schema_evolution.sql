-- uses: delivered_lines, delivered_members
SELECT entity,
       lower(name) AS column_name,
       min(landed_at) AS first_landed_at,
       count(DISTINCT line_number) FILTER (value_type <> 'NULL') AS filled_rows,
       any_value(bronze_rows) - filled_rows AS null_rows
FROM delivered_members
JOIN (SELECT entity, count(*) AS bronze_rows FROM delivered_lines WHERE NOT is_blank GROUP BY entity) USING (entity)
WHERE NOT list_contains(declared, lower(name))
GROUP BY entity, column_name
