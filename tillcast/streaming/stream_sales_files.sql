SELECT file_name, count(*) FILTER (status = 'ok') AS ok_lines, count(*) FILTER (status LIKE 'bad%') AS bad_lines,
       count(*) FILTER (status = 'skipped') AS skipped_lines, coalesce(sum(fields[6]::DOUBLE), 0) AS units
FROM sales_lines GROUP BY file_name
