-- Organisation of each receipt line by owner code.
SELECT l.id AS line_id, o.id AS org_id, o.inv_org_code AS org_code, o.name AS org_name,
       o.company_code, o.company_name
FROM asn_lines l LEFT JOIN inventory_orgs o ON o.inv_org_code = l.cargo_owner_code
