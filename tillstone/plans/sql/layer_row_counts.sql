SELECT layer, table_name, row_count FROM layer_sizes
