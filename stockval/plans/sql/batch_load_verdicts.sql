FROM verdict
