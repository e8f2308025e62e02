"""Writers: keyed serving tables, topic-shaped outputs and partitioned tables."""
