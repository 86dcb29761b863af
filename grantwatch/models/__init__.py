"""Models trained with aggregations and joins. Sums use integers and decimals, so results are deterministic."""
