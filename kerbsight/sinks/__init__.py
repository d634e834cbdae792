"""Writers for tables, named files and incrementally updated tables."""
