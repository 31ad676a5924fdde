-- uses: delivered_members
SELECT entity,
       name AS field_name,
       if(count(DISTINCT nullif(kind, 'null')) = 1, min(nullif(kind, 'null')), 'string') AS inferred_type,
       count(*) FILTER (kind = 'string') AS string_count,
       count(*) FILTER (kind = 'number') AS number_count,
       count(*) FILTER (kind = 'boolean') AS boolean_count,
       count(*) FILTER (kind = 'object') AS object_count,
       count(*) FILTER (kind = 'array') AS array_count,
       count(*) FILTER (kind = 'null') AS null_count
FROM (
    SELECT *,
           CASE WHEN value_type = 'VARCHAR' THEN 'string'
                WHEN value_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(value_type)
           END AS kind
    FROM delivered_members
)
GROUP BY entity, name
