"""Jobs that write to the warehouse, and their individual steps."""
