SELECT * FROM {{refresh_index_weights}}
