"""DataFrame -> DataFrame building blocks.  Every operator works on batch and, where
Spark allows, streaming DataFrames alike."""
