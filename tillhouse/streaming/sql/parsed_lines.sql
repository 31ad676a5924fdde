-- Every line that is not blank, with the fields of all entities typed, and the names that were rescued.
-- uses: delivered_lines
WITH typed AS (
    SELECT *,
           record ->> 'customer_id' AS customer_id,
           record ->> 'name' AS name,
           record ->> 'email' AS email,
           record ->> 'membership_level' AS membership_level,
           record ->> 'region' AS region,
           record ->> 'order_id' AS order_id,
           record ->> 'status' AS status,
           record ->> 'line_item_id' AS line_item_id,
           record ->> 'product_name' AS product_name,
           CASE WHEN regexp_full_match(record ->> 'order_date', '\d{4}-\d\d-\d\d')
                     AND (record ->> 'order_date') > '0001'
                THEN try_cast(record ->> 'order_date' AS DATE) END AS order_date,
           CASE WHEN json_type(record, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(record ->> 'total_amount' AS DOUBLE) END AS total_amount,
           CASE WHEN json_type(record, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> 'quantity' AS INTEGER) END AS quantity,
           CASE WHEN json_type(record, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(record ->> 'unit_price' AS DOUBLE) END AS unit_price
    FROM delivered_lines
    WHERE NOT is_blank
), checked AS (
    SELECT *,
           list_sort(list_filter(json_keys(record), lambda field:
               list_contains(declared, lower(field)) AND CASE field
                   WHEN 'order_date' THEN order_date IS NULL AND (record ->> 'order_date') IS NOT NULL
                   WHEN 'total_amount' THEN total_amount IS NULL AND (record ->> 'total_amount') IS NOT NULL
                   WHEN 'quantity' THEN quantity IS NULL AND (record ->> 'quantity') IS NOT NULL
                   WHEN 'unit_price' THEN unit_price IS NULL AND (record ->> 'unit_price') IS NOT NULL
                   ELSE NOT list_contains(declared, field)
               END)) AS misplaced
    FROM typed
)
SELECT *,
       CASE WHEN record IS NULL THEN '*'
            WHEN len(misplaced) > 0 THEN array_to_string(misplaced, ',') END AS rescued_fields,
       CASE WHEN record IS NULL THEN json_object('_corrupt_record', json_line)::VARCHAR
            WHEN len(misplaced) > 0
                THEN to_json(map(misplaced, list_transform(misplaced, lambda field: (record -> field))))::VARCHAR
       END AS _rescued_data,
       landed_at AS _ingested_at,
       source_file AS _source_file
FROM checked
