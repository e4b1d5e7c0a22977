"""Sales, item, buyer and delivery reports. Each takes a SparkSession and a data directory and returns a DataFrame."""
