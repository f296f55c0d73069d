"""Domain-independent DataFrame operators that avoid task skew from hot keys."""
