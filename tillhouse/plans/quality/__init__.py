"""Data quality reports on invalid, duplicate, late and missing records, and on the effects of cleaning."""
