"""Source files and raw tables: readers and table locations."""
