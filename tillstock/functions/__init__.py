"""Column functions: date parsing and week arithmetic, enum and flag
decoding, and decimal helpers.  All are built-in Spark expressions, so they
stay inside generated code."""
