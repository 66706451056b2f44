FROM {{symbol_history}}
