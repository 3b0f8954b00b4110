"""Table writers with explicit replace / append / snapshot semantics."""
