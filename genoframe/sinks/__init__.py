"""Writers: BED, interval lists, VCF and stored alignment tables."""
