"""Jobs: each takes a SparkSession and the folder of the stored input tables."""
