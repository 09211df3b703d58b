WITH $from_bronze,
spellings AS (
    SELECT column_name, spelling, count(*) AS lines, round(sum(sales), 2) AS sales,
        regexp_replace(trim(lower(nfc_normalize(spelling)), ' '), ' +', ' ', 'g') AS label
    FROM silver UNPIVOT (spelling FOR column_name IN (
        customer_name, customer_segment, product_name, product_category, product_sub_category,
        region, state, city
    ))
    GROUP BY column_name, spelling
)
SELECT column_name, spelling,
    first(spelling) OVER (PARTITION BY column_name, label ORDER BY lines DESC, spelling)
        AS preferred,
    lines, sales
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, label) > 1
