"""Reports, de-duplication, quarantines, sketches, samples and models over DataFrames."""
