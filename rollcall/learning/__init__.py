"""Entity resolution models for cases that the deterministic matching rules cannot decide."""
