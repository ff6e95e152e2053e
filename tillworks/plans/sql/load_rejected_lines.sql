SELECT feed, file_name, line_no, line_text, reason FROM landed_records WHERE reason IS NOT NULL
