WITH rescued AS (
    SELECT *, row_number() OVER () AS record_number
    FROM order_records
    WHERE json_valid(_rescued_data)
), members AS (
    SELECT DISTINCT ON (record_number, field)
           record_number, lower(member.key) AS field, member.type AS value_type, member.value ->> '$' AS content
    FROM rescued, json_each(_rescued_data) AS member
    ORDER BY member.key
), repairs AS (
    SELECT record_number,
           min(content) FILTER (field = 'order_id' AND value_type = 'VARCHAR') AS order_id,
           min(content) FILTER (field = 'customer_id' AND value_type = 'VARCHAR') AS customer_id,
           min(content) FILTER (field = 'status' AND value_type = 'VARCHAR') AS status,
           min(try_strptime(content, ['%Y-%m-%d', '%m/%d/%Y'])::DATE)
               FILTER (field = 'order_date'
                       AND regexp_full_match(content, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')) AS order_date,
           min(try_cast(content AS DOUBLE))
               FILTER (field = 'total_amount'
                       AND (value_type <> 'VARCHAR' OR regexp_full_match(content, '\d+(\.\d+)?')))
               AS total_amount
    FROM members
    GROUP BY record_number
), repaired AS (
    SELECT coalesce(o.order_id, r.order_id) AS order_id,
           coalesce(o.customer_id, r.customer_id) AS customer_id,
           coalesce(o.order_date, r.order_date) AS order_date,
           try_cast(round(try_cast(coalesce(o.total_amount, r.total_amount)::VARCHAR AS DECIMAL(38, 20)), 2)
                    AS DECIMAL(12, 2)) AS total_amount,
           coalesce(o.status, r.status) AS status,
           concat_ws(',',
               if(o.customer_id IS NULL, 'customer_id', NULL),
               if(o.order_date IS NULL, 'order_date', NULL),
               if(o.order_id IS NULL, 'order_id', NULL),
               if(o.status IS NULL, 'status', NULL),
               if(o.total_amount IS NULL, 'total_amount', NULL)) AS repaired_fields,
           _ingested_at, _source_file
    FROM rescued AS o
    JOIN repairs AS r USING (record_number)
    WHERE coalesce(o.total_amount, r.total_amount) > 0
)
SELECT * FROM repaired WHERE COLUMNS(*) IS NOT NULL AND repaired_fields <> ''
