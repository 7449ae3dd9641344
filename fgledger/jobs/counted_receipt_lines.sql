-- Receipt lines of the counted receipt types.
SELECT * FROM asn_lines WHERE type_id IN ('WGRK', 'CJ_RK_OTHER')
