"""Jobs: each public function takes a Spark session and the folder holding the
tables, and returns its result as a DataFrame."""
