SELECT layer, table_name AS model_name, if(layer = 'marts', 'table', 'view') AS materialized,
    row_count, discounted_sum
FROM layer_sizes
WHERE layer != 'raw'
