"""Machine learning models trained on the annotations."""

# Whole chromosomes are held out for testing, because neighbouring variants are not independent.
HELD_OUT_CHROMS = ("chr2", "chr5", "chr8", "chr11", "chr14")
