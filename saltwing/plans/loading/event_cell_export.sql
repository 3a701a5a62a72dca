SELECT * FROM loaded_cells
