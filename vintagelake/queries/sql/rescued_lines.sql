-- uses: data_lines
SELECT source_file, line_no, len(header)::INTEGER AS expected_fields, len(fields)::INTEGER AS actual_fields,
       if(len(fields) > len(header), array_to_string(string_split(line, chr(9))[len(header) + 1:], chr(9)), NULL)
           AS rescued
FROM data_lines
WHERE len(fields) != len(header)
