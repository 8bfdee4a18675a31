SELECT dataset, file_name, line_text, reason FROM $judged_lines WHERE reason IS NOT NULL
