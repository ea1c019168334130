"""Revenue extraction steps, each implemented as a DataFrame transformation."""
