SELECT symbol || '_' || bar_interval || '.csv' AS file_name,
       array_to_string([name FOR name IN ['timestamp', 'open', 'high', 'low', 'close', 'volume']
                        IF list_contains(names, name) IS NOT TRUE], ',') AS missing_columns
FROM {{file_headers}}
WHERE has_columns IS NOT TRUE
