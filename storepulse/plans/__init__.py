"""Query plans: each function takes a SparkSession and the folder of input
tables (plus optional parameters) and returns a lazy DataFrame."""
