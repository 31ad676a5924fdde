-- One row per top-level member of every delivered record.
-- uses: delivered_lines
SELECT entity, declared, landed_at, line_number, member.key AS name, member.type AS value_type
FROM (SELECT *, row_number() OVER () AS line_number FROM delivered_lines), json_each(record) AS member
