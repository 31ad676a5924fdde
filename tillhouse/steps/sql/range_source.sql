SELECT row_number() OVER () - 1 AS id FROM order_records
