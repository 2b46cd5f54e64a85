"""Fixed-schema readers and writers: input tables, date partitions, raw feed lines."""
