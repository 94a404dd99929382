FROM loaded_count
