SELECT * FROM current_cells
