-- Degraded label: failures above a fifth of attempts, NaN on either side giving 0.
SELECT example_id,
  CASE WHEN NOT isnan(coalesce(failures, 0)) AND NOT isnan(coalesce(attempts, 0))
        AND coalesce(failures, 0) > 0.2 * coalesce(attempts, 0) THEN 1 ELSE 0 END AS label
FROM kpi_examples
