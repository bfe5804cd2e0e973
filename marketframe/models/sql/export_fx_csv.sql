FROM {{fx_history}}
