FROM merged_worklist
