"""Company valuation benchmarks on Spark, from dated JSON documents to a star schema and reports."""
