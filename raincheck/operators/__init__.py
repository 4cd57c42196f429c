"""Generic relational operators with no sales or weather domain logic."""
