-- Current profile per subscriber: latest change wins (greater profile on ties), deletions drop out.
WITH h AS (
  SELECT regexp_replace(ue_id, '^\s+|\s+$', '', 'g') AS ue_id, plmn_id, updated_at, profile FROM subscribers
), w AS (
  SELECT *, row_number() OVER (PARTITION BY ue_id ORDER BY updated_at DESC, profile DESC NULLS LAST, plmn_id DESC) AS rn FROM h
)
SELECT ue_id, regexp_replace(ue_id, '^imsi-', '') AS imsi, plmn_id, updated_at, profile FROM w WHERE rn = 1 AND profile IS NOT NULL
