"""Column expressions for SAM and VCF fields."""
