SELECT count(*) AS records FROM bronze_lines
