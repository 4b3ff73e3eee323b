"""Incrementally maintained tables: the image lookup, current reviews and invoice total history."""
