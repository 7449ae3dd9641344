SELECT * FROM {{receipt_movements}} UNION ALL SELECT * FROM {{return_movements}}
