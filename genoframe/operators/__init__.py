"""DataFrame-to-DataFrame operators: alignments, regions, intervals, quality,
duplicates, variants, observations, recalibration, calling and realignment."""
