-- Acquisition or trial orders of July 2025 at DMart or AAA stores.
WITH pvn AS (
  SELECT DISTINCT partner_id, business_type.business_type_description, partner_name, is_aaa, franchise.franchise_name,
    CASE WHEN coalesce(regexp_matches(lower(partner_name), 'ownmart|omt'), false) THEN 'DMart' WHEN is_aaa THEN 'AAA' ELSE 'Local Store' END AS vendor_type
  FROM partners
),
onb AS (
  SELECT DISTINCT c.user_id, c.registered_date_partition AS first_order_date_qc, c.order_id, p.vendor_type
  FROM customer_orders c JOIN pvn p ON c.partner_id = p.partner_id
  WHERE (c.acq OR c.qc_trial) AND c.registered_date_partition BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
    AND p.vendor_type IN ('DMart', 'AAA')
)
SELECT * FROM onb
