"""Daily procedure volumes from radiology charge extracts, on Apache Spark."""
