-- uses: parsed_lines
SELECT membership_level, count(*) AS record_count, count(*) / sum(count(*)) OVER () AS share
FROM parsed_lines
WHERE entity = 'customers' AND record IS NOT NULL
GROUP BY membership_level
