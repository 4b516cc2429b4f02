"""Generic DataFrame operators that Spark lacks, independent of GPU and billing logic."""
