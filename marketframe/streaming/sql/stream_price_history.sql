FROM {{price_history}}
