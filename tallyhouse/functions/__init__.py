"""Column expressions: cleansing rules, key matching and integer aggregates.

Everything here is built from Spark's own functions, so it compiles into
whole-stage generated code and never crosses into Python per row.
"""
