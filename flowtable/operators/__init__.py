"""DataFrame -> DataFrame operators. Each takes explicit key, order and time columns."""
