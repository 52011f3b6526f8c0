"""Feed schemas, input table readers and output table storage."""
