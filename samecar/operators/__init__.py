"""Building blocks that take and return DataFrames. They open no input table and start no session."""
