SELECT file_path, line, verdict AS reason, len(f)::INTEGER AS fields, count(*) AS copies
FROM judged_lines
WHERE verdict NOT IN ('accepted', 'header')
GROUP BY ALL
