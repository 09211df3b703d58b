SELECT 0 AS run_no, * FROM ($gold_build)
UNION ALL
(WITH cutoff AS (SELECT epoch(TIMESTAMP '2026-02-15')) SELECT 1, * FROM ($amended_gold))
UNION ALL
(WITH cutoff AS (SELECT 'infinity'::DOUBLE) SELECT 2, * FROM ($amended_gold))
