"""Rules for matching bank lines to the client lines that record the same payments."""
