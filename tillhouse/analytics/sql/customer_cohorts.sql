WITH $from_bronze,
members AS (
    SELECT customer_name, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM silver
    GROUP BY customer_name
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    count(DISTINCT customer_name) AS customers, cohort_size,
    count(DISTINCT customer_name) / cohort_size AS retention, round(sum(sales), 2) AS sales
FROM silver JOIN members USING (customer_name) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
