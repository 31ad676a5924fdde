-- uses: parsed_lines
SELECT entity, source_file, json_line, rescued_fields FROM parsed_lines WHERE rescued_fields IS NOT NULL
