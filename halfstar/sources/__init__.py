"""Readers and writers: typed tables, raw catalog and rating lines, the live feed,
and versioned outputs in a shared work folder."""
