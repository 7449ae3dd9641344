-- Days from the planned start to the arrival of goods, per production line and month.
-- Rows of a receipt are equal, so its time is the same whichever is taken.
WITH arrived AS (
    SELECT production_line, CAST(date_trunc('month', plan_begin_date) AS DATE) AS month, coalesce(quantity, 0) AS quantity,
           date_trunc('month', r.receive_time) <> date_trunc('month', plan_begin_date) AS other_month,
           (epoch_us(r.receive_time) - epoch_us(plan_begin_date)) / 86400000000.0 AS days
    FROM {{_goods_valued}} m JOIN (SELECT id, min(receive_time) AS receive_time FROM asn_receipts GROUP BY id) r ON r.id = m.document_id
    WHERE direction = 'receipt'
), placed AS (
    SELECT *, cume_dist() OVER (PARTITION BY production_line, month ORDER BY days) AS share FROM arrived
)
SELECT production_line, month, count(*) AS movements, CAST(sum(quantity) AS DECIMAL(38, 4)) AS quantity,
       CAST(coalesce(sum(quantity) FILTER (other_month), 0) AS DECIMAL(38, 4)) AS other_month_quantity,
       CAST(min(days) FILTER (share >= 0.5) AS DOUBLE) AS median_days, CAST(min(days) FILTER (share >= 0.9) AS DOUBLE) AS p90_days
FROM placed
GROUP BY production_line, month
