"""Multi-hop graph queries: entity resolution, connected regions and column lineage."""
