-- uses: parsed_lines
SELECT customer_id, name, email, membership_level, region, rescued_fields, _rescued_data, _ingested_at, _source_file
FROM parsed_lines
WHERE entity = 'customers'
