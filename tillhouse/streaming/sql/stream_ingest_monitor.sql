-- uses: checked_records
SELECT entity,
       make_timestamp(epoch_us(_file_modified_at))::DATE AS source_day,
       count(*) AS record_count,
       count(*) FILTER (reason = 'rescued') AS rescued_count,
       count(reason) AS rejected_count,
       count(*) FILTER (_ingested_at > _file_modified_at + INTERVAL 48 HOUR) AS late_count,
       floor(max(epoch_us(_ingested_at) - epoch_us(_file_modified_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM checked_records
GROUP BY entity, source_day
