"""Domain-independent relational operators that stay parallel under key skew."""
