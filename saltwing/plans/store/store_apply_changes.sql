SELECT * FROM changed_cells
