-- Table expressions over csv_lines: each file's header, its records, and those of accepted files.
split AS (
    SELECT *,
        row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '\"', '"'), field), '')
        ) AS fields
    FROM csv_lines
    WHERE trim(line_text, ' ') != ''
),
headers AS (
    SELECT file_id, line_text AS header, fields AS header_fields,
        coalesce(list_transform(fields, lambda name: lower(name)), []) AS names,
        list_sort(list_filter([
            'Order ID', 'Order Date', 'Ship Date', 'Customer Name', 'Customer Age',
            'Customer Segment', 'Product Name', 'Product Category',
            'Product Sub-Category', 'Product Base Margin', 'Region', 'State', 'City',
            'Number of Records', 'Order Quantity', 'Sales', 'Profit', 'Discount',
            'Shipping Cost', 'Unit Price'
        ], lambda required: list_position(names, lower(required)) IS NULL)) AS missing_columns
    FROM (SELECT DISTINCT file_id FROM csv_lines)
    LEFT JOIN (SELECT * FROM split WHERE is_header) USING (file_id)
),
records AS (SELECT * FROM split JOIN headers USING (file_id) WHERE NOT is_header),
raw AS (
    SELECT file_id,
        fields[list_position(names, 'order id')] AS order_id,
        fields[list_position(names, 'order date')] AS order_date,
        fields[list_position(names, 'ship date')] AS ship_date,
        fields[list_position(names, 'customer name')] AS customer_name,
        fields[list_position(names, 'customer age')] AS customer_age,
        fields[list_position(names, 'customer segment')] AS customer_segment,
        fields[list_position(names, 'product name')] AS product_name,
        fields[list_position(names, 'product category')] AS product_category,
        fields[list_position(names, 'product sub-category')] AS product_sub_category,
        fields[list_position(names, 'product base margin')] AS product_base_margin,
        fields[list_position(names, 'region')] AS region,
        fields[list_position(names, 'state')] AS state,
        fields[list_position(names, 'city')] AS city,
        fields[list_position(names, 'number of records')] AS number_of_records,
        fields[list_position(names, 'order quantity')] AS order_quantity,
        fields[list_position(names, 'sales')] AS sales,
        fields[list_position(names, 'profit')] AS profit,
        fields[list_position(names, 'discount')] AS discount,
        fields[list_position(names, 'shipping cost')] AS shipping_cost,
        fields[list_position(names, 'unit price')] AS unit_price,
        fields[list_position(names, 'ship mode')] AS ship_mode,
        fields[list_position(names, 'notes')] AS notes
    FROM records
    WHERE len(missing_columns) = 0
),
$cleaning
