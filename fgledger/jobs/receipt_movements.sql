SELECT * EXCLUDE (direction, exported, line_id, document_id, place) FROM {{_goods_valued}} WHERE direction = 'receipt'
