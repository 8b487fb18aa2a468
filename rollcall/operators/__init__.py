"""Generic DataFrame operators, independent of the people and mailing list domain."""
