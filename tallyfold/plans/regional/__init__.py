"""Regional reporting: build totals, reports, trends and audits from raw string-typed extracts."""
