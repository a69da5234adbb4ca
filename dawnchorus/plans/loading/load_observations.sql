SELECT * FROM loaded_rows
