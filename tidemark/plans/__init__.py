"""Named jobs, each ``function(spark, data_folder) -> DataFrame``, and the ingestion run."""
