"""Customer dimension: database extract and load, missing tokens, CSV type inference."""
