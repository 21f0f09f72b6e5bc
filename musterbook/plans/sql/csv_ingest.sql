SELECT line_id, feed, column_name, cell_value FROM loaded_cells
