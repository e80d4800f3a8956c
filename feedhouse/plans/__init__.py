"""plans of feedhouse."""
