"""genoframe: genomic read-to-variant analytics on Spark DataFrames."""
