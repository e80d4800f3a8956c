"""streaming of feedhouse."""
