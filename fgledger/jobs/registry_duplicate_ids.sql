-- Registry ids listed more than once, and the NULL id.
SELECT enterprise_id, count(*) AS listed FROM site_registry GROUP BY enterprise_id
HAVING count(*) > 1 OR enterprise_id IS NULL
