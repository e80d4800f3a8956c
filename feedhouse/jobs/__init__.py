"""jobs of feedhouse."""
