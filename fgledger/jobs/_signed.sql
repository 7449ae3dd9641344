SELECT * FROM {{signed_movement_union}}
