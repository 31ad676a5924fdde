-- uses: checked_records
SELECT entity, record_key, reason, _ingested_at, _source_file FROM checked_records WHERE reason IS NOT NULL
