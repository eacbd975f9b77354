"""Dashboard metrics as tables, computed for a single filter selection or a batch of selections."""
