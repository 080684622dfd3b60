"""Output storage: the layered warehouse, incrementally loaded tables and a relational database."""
