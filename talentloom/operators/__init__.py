"""Generic DataFrame operators, parameterized by entity, item, time and value columns."""
