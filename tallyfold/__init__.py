"""Regional case reporting and salesperson merging on PySpark."""
