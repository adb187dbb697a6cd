"""Generic DataFrame operators that Spark lacks, independent of trips, stays and cells."""
