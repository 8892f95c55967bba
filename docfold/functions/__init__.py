"""Column expressions: scalar helpers, the tokenizer and the stemmers."""
