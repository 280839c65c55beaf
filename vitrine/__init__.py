"""Marketplace order analytics on Spark: clean raw exports, build a star schema, compute KPIs."""
