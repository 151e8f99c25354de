"""Column expressions: tokens, lines, key/value splitting and number grammars."""
