"""Named jobs. Each takes ``(spark, root)`` -- ``root`` being the folder holding the landed
Parquet tables -- plus keyword parameters, and returns a lazy DataFrame."""
