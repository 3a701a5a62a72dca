WITH RECURSIVE held AS (
    SELECT DISTINCT file_path, fleet, sn, optime_ms FROM judged_lines WHERE verdict = 'accepted'
), links AS (
    SELECT DISTINCT a.file_path AS source, b.file_path AS target
    FROM held AS a JOIN held AS b USING (fleet, sn, optime_ms)
), reach AS (
    SELECT file_path, file_path AS other FROM event_lines
    UNION SELECT file_path, target FROM reach JOIN links ON source = other
), members AS (
    SELECT file_path, min(other) AS group_path FROM reach GROUP BY file_path
), sizes AS (
    SELECT group_path, count(DISTINCT file_path) AS group_files,
           count(DISTINCT (fleet, sn, optime_ms)) FILTER (fleet IS NOT NULL) AS group_operations
    FROM members LEFT JOIN held USING (file_path) GROUP BY group_path
)
SELECT file_path, group_path, group_files, group_operations FROM members JOIN sizes USING (group_path)
