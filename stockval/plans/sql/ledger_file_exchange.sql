FROM stored_row
