-- The records of the files that have no bad record.
SELECT * FROM landed_records QUALIFY count(reason) OVER (PARTITION BY feed, file_name) = 0
