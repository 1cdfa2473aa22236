"""Football match analytics on Spark: feeds in, enriched match tables out."""
