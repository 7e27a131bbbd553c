"""End-to-end jobs. Each takes a SparkSession and the folder holding the input
tables, reads whole tables, and returns its result as a DataFrame. Jobs that
change tables also store the changed tables under ``out_dir`` (by default a new
folder under ``spark.checkpoint.dir``)."""
