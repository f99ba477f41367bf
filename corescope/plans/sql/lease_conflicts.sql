-- Pairs of leases holding the same address over a positive overlap.
SELECT a.ip, a.lease_id AS lease_id_a, b.lease_id AS lease_id_b, a.imsi AS imsi_a, b.imsi AS imsi_b,
  greatest(a.valid_from, b.valid_from) AS overlap_start,
  CASE WHEN a.valid_to IS NULL THEN b.valid_to WHEN b.valid_to IS NULL THEN a.valid_to ELSE least(a.valid_to, b.valid_to) END AS overlap_end
FROM ip_leases a JOIN ip_leases b ON a.ip = b.ip AND a.lease_id < b.lease_id
WHERE greatest(a.valid_from, b.valid_from)
    < coalesce(CASE WHEN a.valid_to IS NULL THEN b.valid_to WHEN b.valid_to IS NULL THEN a.valid_to ELSE least(a.valid_to, b.valid_to) END, TIMESTAMPTZ '9999-12-31')
