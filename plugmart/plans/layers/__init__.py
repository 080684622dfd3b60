"""Load the medallion layers: bronze (raw text), silver (typed data) and gold (star schema)."""
