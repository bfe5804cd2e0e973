"""Generic DataFrame operators that Spark lacks, or whose built-in versions suffer from key skew."""
