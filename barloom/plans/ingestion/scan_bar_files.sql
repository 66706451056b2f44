SELECT * EXCLUDE (stamp) FROM {{file_lines}}
