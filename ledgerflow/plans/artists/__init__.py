"""Artist search: paged API landing, flattening, genre counts."""
