"""Writers for predictions, model reports and incrementally updated tables."""
