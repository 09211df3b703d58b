SELECT region, sales, sales / sum(sales) OVER () AS share
FROM ($gold_region)
ORDER BY sales DESC, region NULLS FIRST
