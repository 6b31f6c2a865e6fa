"""Storage backends for facts: a Parquet warehouse or a relational database, behind one interface."""
