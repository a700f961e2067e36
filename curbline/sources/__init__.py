"""Readers and writers: trip files, the zone lookup, stored tables and message topics."""
