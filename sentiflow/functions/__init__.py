"""Column functions: post cleaning, tokenizing and score-log fields."""
